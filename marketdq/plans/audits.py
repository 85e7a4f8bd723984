"""Audits that compare stored layers and feeds: lost rows, missing days, disagreeing prices, doubtful outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdq.functions.columns import finite_or_null, strict_date
from marketdq.operators.anomaly import zscore
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.enforce import enforce_bar_schema
from marketdq.operators.sizing import join_small
from marketdq.plans.layers import SILVER_KEY, SILVER_ORDER


def reconcile_layers(landed: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Account for every landed row in the stored tables, per landing batch.

    Copies of a record count as replayed. Each record is then quarantined, in silver, superseded by a
    newer row of its ticker and day in silver, or lost. After a complete run none is lost.
    """
    rows = landed.groupBy("record_id", "batch_id").agg(
        F.count("*").alias("copies"),
        F.first(F.struct("ticker", strict_date("trade_date").alias("trade_date"), "ingestion_timestamp")).alias("row"))
    bad = quarantine.select("record_id").distinct().withColumn("is_bad", F.lit(True))
    held = silver.select(*SILVER_KEY, F.struct(*SILVER_ORDER).alias("held"))
    placed = (rows.select("record_id", "batch_id", "copies", "row.*").join(bad, "record_id", "left").join(held, SILVER_KEY, "left"))
    place = (F.when(F.col("is_bad"), "quarantined").when(F.col("held.record_id") == F.col("record_id"), "silver")
             .when(F.col("held") > F.struct(*SILVER_ORDER), "superseded").otherwise("lost"))
    count = lambda name: F.count_if(F.col("place") == name).alias(f"{name}_records")
    return (placed.withColumn("place", place).groupBy("batch_id")
            .agg(F.sum("copies").alias("landed_rows"), (F.sum("copies") - F.count("*")).alias("replayed_rows"),
                 *[count(name) for name in ("quarantined", "silver", "superseded", "lost")]))


def missing_bars(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Unbroken runs of market days on which a ticker has no bar between its first and its last one.

    Market days are the days on which any ticker has one. quarantined_days counts the missed days
    for which a bar came but was quarantined.
    """
    # One row per trading day of the market, so one task numbers them all.
    calendar = (silver.select("trade_date").distinct()
                .withColumn("day_no", F.row_number().over(Window.orderBy("trade_date"))))
    days = silver.select("ticker", "trade_date", F.lit(True).alias("has_bar"))
    failed = quarantine.select(*SILVER_KEY).dropna().distinct()
    per_day = (days.unionByName(failed.join(days, SILVER_KEY, "left_anti").withColumn("has_bar", F.lit(False)))
               .join(F.broadcast(calendar), "trade_date"))
    order = Window.partitionBy("ticker").orderBy("day_no")
    bar_no = F.when(F.col("has_bar"), F.col("day_no"))
    last = F.last(bar_no, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.first(bar_no, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    # A gap runs from the day after a bar to the day before the ticker's next one.
    start = F.when(F.col("has_bar"), F.col("day_no")).otherwise(last)
    gaps = (per_day.withColumns({"_from": start, "_to": following}).where(F.col("_to") - F.col("_from") > 1)
            .groupBy("ticker", "_from", "_to").agg(F.count_if(~F.col("has_bar")).alias("quarantined_days")))
    day = lambda name: F.broadcast(calendar.select(F.col("day_no").alias(f"_{name}"), F.col("trade_date").alias(f"gap_{name}")))
    return (gaps.withColumns({"_start": F.col("_from") + 1, "_end": F.col("_to") - 1}).join(day("start"), "_start").join(day("end"), "_end")
            .select("ticker", "gap_start", "gap_end", (F.col("_end") - F.col("_start") + 1).cast("long").alias("missing_days"),
                    "quarantined_days"))


def reconcile_closes(ticks: DataFrame, landed: DataFrame) -> DataFrame:
    """The last tick of each symbol and day beside the closes that each source landed for that day.

    Days that only one side has are kept, with the other side NULL. Ticks count on the UTC day of their event
    time, however late they came; of equal event times the message accepted last counts.
    """
    usable = F.col("symbol").isNotNull() & F.col("event_time").isNotNull() & finite_or_null("price").isNotNull()
    last = (ticks.where(usable).groupBy(F.col("symbol").alias("ticker"), F.to_date("event_time").alias("trade_date"))
            .agg(F.max_by(F.struct(F.col("source_system").alias("tick_source"), F.col("price").alias("tick_close")),
                          F.struct("event_time", "enqueued_time", "seq_no")).alias("tick"))
            .select(*SILVER_KEY, "tick.*"))
    bars = enforce_bar_schema(landed, issues_col=None).where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
    newest = (latest_per_key(bars, [*SILVER_KEY, "source_system"], SILVER_ORDER)
              .select(*SILVER_KEY, F.col("source_system").alias("bar_source"), F.col("close_price").alias("bar_close")))
    return (newest.join(last, SILVER_KEY, "full").withColumn("close_diff", F.col("bar_close") - F.col("tick_close"))
            .select(*SILVER_KEY, "bar_source", "tick_source", "tick_close", "bar_close", "close_diff",
                    F.try_divide(100 * F.col("close_diff"), F.col("tick_close")).alias("diff_pct")))


def triage_anomalies(gold: DataFrame, silver_ticks: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Whether the ticks of the day confirm each bar flagged for its price.

    The median tick price is held against the bar's own statistics. A finding is no_ticks, confirmed if the ticks
    lie as far off on the same side, or else contradicted.
    """
    flagged = gold.where("is_price_anomaly")
    traded = silver_ticks.select(F.col("symbol").alias("ticker"), F.to_date("event_time").alias("trade_date"), "price")
    prices = (join_small(traded, flagged.select(*SILVER_KEY), on=SILVER_KEY, how="left_semi")
              .groupBy(*SILVER_KEY).agg(F.count("*").alias("tick_count"), F.median("price").alias("tick_price")))
    z = F.col("z_tick")
    finding = (F.when(F.col("tick_count") == 0, "no_ticks")
               .when((F.abs(z) >= threshold) & (F.signum(z) == F.signum("z_close")), "confirmed").otherwise("contradicted"))
    return (flagged.join(prices, SILVER_KEY, "left").withColumn("tick_count", F.coalesce("tick_count", F.lit(0)))
            .withColumn("z_tick", zscore(F.col("tick_price"), F.col("mean_close"), F.col("std_close")))
            .select(*SILVER_KEY, "source_system", "close_price", "z_close", "tick_count", "tick_price", "z_tick", finding.alias("finding")))
