"""Reports and datasets over landed daily bars.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdq.functions import pct, strict_date
from marketdq.functions.rules import ALL_RULES
from marketdq.operators import metrics
from marketdq.operators.anomaly import iqr_flags, rolling_stats as rolling
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.enforce import BAR_COLUMNS, PRICE_COLUMNS, enforce_bar_schema
from marketdq.operators.lookup import flag_known
from marketdq.operators.validate import VERDICT
from marketdq.plans.layers import (
    gold_from_silver,
    landed_bars,
    scorecard_from_gold,
    silver_bars,
    ticker_reference,
    validated_bars,
)

BAR_FIELDS = ["ticker", "open_price", "close_price", "high_price", "low_price",
              "volume", "trade_date", "source_system"]
PROFILED_COLUMNS = ["ticker", "trade_date", "open_price", "close_price", "high_price",
                    "low_price", "volume"]
SLA_MINUTES = 5
# Alert thresholds: validity below 85, anomaly rate above 5, quarantine rate above 10.
ALERT_RULES = {
    "dq_score": ("below", 85.0),
    "anomaly_rate_pct": ("above", 5.0),
    "quarantine_rate_pct": ("above", 10.0),
}
ANOMALY_WINDOW_AS_OF = datetime(2024, 3, 15, 12, 0, 0, tzinfo=timezone.utc)
ANOMALY_WINDOW_DAYS = 30


def _not_valid():
    return ~F.col(VERDICT).eqNullSafe(True)


def enforced_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars with non-finite prices and unreadable dates as NULL, and the fields changed."""
    return enforce_bar_schema(landed_bars(spark, root)).select(*BAR_COLUMNS, "enforce_issues")


def known_ticker_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each landed bar marked TRUE, FALSE or NULL for membership in the ticker reference."""
    return (flag_known(landed_bars(spark, root), ticker_reference(spark, root))
            .select("record_id", "ticker", "batch_id", "is_known_ticker"))


def validated(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar with the six rule columns and the record verdict."""
    return validated_bars(spark, root)


def completeness_per_record(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of the eight bar fields present in each landed record."""
    enforced = enforce_bar_schema(landed_bars(spark, root), issues_col=None)
    return (metrics.record_completeness(enforced, BAR_FIELDS)
            .select("record_id", "batch_id", "completeness_pct"))


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed version of each (ticker, trade day), before any validation."""
    bars = landed_bars(spark, root).withColumn("trade_day", strict_date("trade_date"))
    return (latest_per_key(bars, ["ticker", "trade_day"], ["ingestion_timestamp", "record_id"])
            .select("ticker", "trade_day", "record_id", "trade_date", "open_price",
                    "close_price", "high_price", "low_price", "volume", "source_system",
                    "ingestion_timestamp", "batch_id"))


def batch_scores(spark: SparkSession, root: str) -> DataFrame:
    """Validity score of each landing batch."""
    return metrics.validity_score(validated_bars(spark, root), ["batch_id"])


def batch_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL or NaN count and share of each bar value column, per landing batch."""
    prof = metrics.null_profile(landed_bars(spark, root), ["batch_id"], PROFILED_COLUMNS,
                                nan_columns=list(PRICE_COLUMNS))
    return prof.select("batch_id", "column_name", "null_count",
                       pct("null_count", "_rows").alias("null_pct"))


def bar_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Records repeating a ticker and trade day, per source and overall (NULL source)."""
    bars = landed_bars(spark, root)
    return metrics.duplicate_rate(bars, [F.col("ticker"), strict_date("trade_date")],
                                  ["source_system"], overall=True)


def rule_outcomes_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Pass, fail and unknown counts of each rule per source."""
    return metrics.rule_outcomes(validated_bars(spark, root), ["source_system"], ALL_RULES)


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each of the five row rules: always five rows, one scan."""
    return metrics.rule_violations(validated_bars(spark, root))


def completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of five key columns and the share of rows with all four scored ones."""
    v = validated_bars(spark, root)

    def nulls(c: str):
        return F.sum(F.col(c).isNull().cast("long"))

    all_present = (F.col("ticker").isNotNull() & F.col("close_price").isNotNull()
                   & F.col("volume").isNotNull() & F.col("trade_date").isNotNull())
    return (v.agg(F.count(F.lit(1)).alias("total_records"),
                  nulls("ticker").alias("null_ticker"),
                  nulls("close_price").alias("null_close_price"),
                  nulls("open_price").alias("null_open_price"),
                  nulls("volume").alias("null_volume"),
                  nulls("trade_date").alias("null_trade_date"),
                  F.sum(all_present.cast("long")).alias("_complete"))
            .withColumn("completeness_score_pct", pct("_complete", "total_records"))
            .drop("_complete"))


def _ingestion_spread(df: DataFrame) -> dict:
    start, end = F.col("pipeline_start"), F.col("pipeline_end")
    minutes = ((F.unix_seconds(F.date_trunc("minute", end))
                - F.unix_seconds(F.date_trunc("minute", start))) / 60).cast("long")
    return {"duration_minutes": minutes}


def sla_status(minutes_col: str = "duration_minutes"):
    return F.when(F.col(minutes_col) <= SLA_MINUTES, F.lit("PASS")).otherwise(F.lit("FAIL"))


def sla_compliance(spark: SparkSession, root: str, by: str = "batch_id") -> DataFrame:
    """Per landing batch: first and last ingestion, whole minutes between, rows, PASS/FAIL.

    `by` names the grouping column: a landing run by default, or a finer
    unit such as a micro-batch.
    """
    out = metrics.ingestion_spread(landed_bars(spark, root), [by], sla_minutes=SLA_MINUTES)
    return out.select(by, "pipeline_start", "pipeline_end", "duration_minutes",
                      "records_processed", "sla_status")


def batch_health(spark: SparkSession, root: str) -> DataFrame:
    """One health record per landing batch, from a single aggregate pass."""
    v = validated_bars(spark, root)
    out = v.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(F.col(VERDICT).eqNullSafe(True)).alias("valid_records"),
        F.min("ingestion_timestamp").alias("pipeline_start"),
        F.max("ingestion_timestamp").alias("pipeline_end"))
    out = (out.withColumn("quarantined_records", F.col("records_processed") - F.col("valid_records"))
           .withColumn("dq_score", pct("valid_records", "records_processed"))
           .withColumns(_ingestion_spread(out))
           .withColumn("sla_status", sla_status()))
    return out.select("batch_id", "records_processed", "valid_records", "quarantined_records",
                      "dq_score", "pipeline_start", "pipeline_end", "duration_minutes", "sla_status")


def quarantine_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of landed bars whose verdict is not TRUE, per source."""
    return metrics.rate(validated_bars(spark, root), ["source_system"], _not_valid(),
                        "total_records", "quarantined_records", "quarantine_rate_pct")


def gold_bars(spark: SparkSession, root: str) -> DataFrame:
    """Silver bars with per-ticker z-scores of close and volume and outlier flags."""
    return gold_from_silver(silver_bars(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard per trade date, ticker and source over gold bars."""
    return scorecard_from_gold(gold_bars(spark, root))


def anomaly_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of gold bars flagged as anomalous, per source."""
    return metrics.rate(gold_bars(spark, root), ["source_system"], F.col("is_anomaly"),
                        "total_records", "anomaly_count", "anomaly_rate_pct")


def anomaly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Gold bar counts per ticker and pair of price and volume flags."""
    return (gold_bars(spark, root)
            .groupBy("ticker", "is_price_anomaly", "is_volume_anomaly")
            .agg(F.count(F.lit(1)).alias("record_count")))


def _source_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded completeness, validity, quarantine, duplicate and anomaly shares per source.

    Two aggregate passes: one over validated rows, one over gold; the two
    one-row-per-source results are joined.
    """
    enforced_fields = sum(F.col(c).isNotNull().cast("int") for c in BAR_FIELDS)
    v = validated_bars(spark, root).withColumn("_trade_day", F.col("trade_date"))
    per_source = v.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.lit(100.0) * enforced_fields / F.lit(len(BAR_FIELDS))).alias("completeness_pct"),
        F.count_if(F.col(VERDICT).eqNullSafe(True)).alias("_valid"),
        F.count_distinct(F.struct("ticker", "_trade_day")).alias("_keys"))
    gold = gold_bars(spark, root).groupBy("source_system").agg(
        F.count(F.lit(1)).alias("_gold_rows"),
        F.count_if(F.col("is_anomaly").eqNullSafe(True)).alias("_anomalies"))
    return (per_source.join(gold, "source_system", "left")
            .withColumns({
                "validity_pct": F.lit(100.0) * F.col("_valid") / F.col("_rows"),
                "quarantine_pct": F.lit(100.0) * (F.col("_rows") - F.col("_valid")) / F.col("_rows"),
                "anomaly_rate_pct": F.try_divide(F.lit(100.0) * F.col("_anomalies"), F.col("_gold_rows")),
                "duplicate_rate_pct": F.lit(100.0) * (F.col("_rows") - F.col("_keys")) / F.col("_rows"),
            }))


# Weights of the blended score: completeness, validity, non-anomalous share, non-duplicate share.
EQUAL_WEIGHTS = (1.0, 1.0, 1.0, 1.0)


def overall_dq_score(spark: SparkSession, root: str,
                     weights: tuple[float, float, float, float] = EQUAL_WEIGHTS) -> DataFrame:
    """Weighted blend of completeness, validity, non-anomalous and non-duplicate shares.

    A missing part (a source with no gold rows has no anomaly rate) drops
    out together with its weight.
    """
    m = _source_metrics(spark, root)
    parts = [F.col("completeness_pct"), F.col("validity_pct"),
             F.lit(100.0) - F.col("anomaly_rate_pct"), F.lit(100.0) - F.col("duplicate_rate_pct")]
    total = sum(F.coalesce(p * F.lit(w), F.lit(0.0)) for p, w in zip(parts, weights))
    count = sum(p.isNotNull().cast("double") * F.lit(w) for p, w in zip(parts, weights))
    m = m.withColumn("overall_dq_score", F.try_divide(total, count))
    return m.select("source_system",
                    *[F.round(c, 2).alias(c) for c in
                      ("completeness_pct", "validity_pct", "anomaly_rate_pct",
                       "duplicate_rate_pct", "overall_dq_score")])


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per source and metric breaching its threshold."""
    m = _source_metrics(spark, root).select(
        "source_system",
        F.round("validity_pct", 2).alias("dq_score"),
        F.round("anomaly_rate_pct", 2).alias("anomaly_rate_pct"),
        F.round("quarantine_pct", 2).alias("quarantine_rate_pct"))
    return metrics.threshold_alerts(m, ["source_system"], ALERT_RULES)


def iqr_anomalies(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Quartile-fence outliers of close and volume per ticker over silver bars."""
    s = silver_bars(spark, root).select("ticker", "trade_date", "close_price", "volume")
    out = iqr_flags(s, ["ticker"], {"close_price": "close", "volume": "volume"}, k)
    return (out.withColumn("is_iqr_anomaly", F.col("is_close_outlier") | F.col("is_volume_outlier"))
            .select("ticker", "trade_date", "close_price", "volume", "close_q1", "close_q3",
                    "is_close_outlier", "volume_q1", "volume_q3", "is_volume_outlier",
                    "is_iqr_anomaly"))


def rolling_bar_stats(spark: SparkSession, root: str, rows: int = 7) -> DataFrame:
    """Seven-row moving mean and deviation of close and volume per ticker."""
    s = silver_bars(spark, root).select("ticker", "trade_date", "close_price", "volume")
    return rolling(s, ["ticker"], ["trade_date"], {"close_price": "close", "volume": "volume"}, rows)


def dq_by_date_source(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: clean share per trade date and source, a ratio of summed counts."""
    return (scorecard(spark, root).groupBy("report_date", "source_system")
            .agg(F.sum("total_records").alias("total_records"),
                 F.sum("anomaly_count").alias("total_anomalies"),
                 F.sum("clean_count").alias("total_clean"))
            .withColumn("overall_dq_score_pct", pct("total_clean", "total_records")))


def anomaly_rate_by_ticker(spark: SparkSession, root: str,
                           as_of: datetime = ANOMALY_WINDOW_AS_OF,
                           days: int = ANOMALY_WINDOW_DAYS) -> DataFrame:
    """Report 2: anomaly count and rate per ticker since `days` before `as_of`.

    The cutoff keeps the time of day, so the boundary date itself counts
    only when `as_of` is at midnight.
    """
    # Compared as zone-free UTC wall-clock times, whatever the session zone.
    as_of_utc = as_of.astimezone(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    cutoff = F.lit(as_of_utc).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    g = gold_bars(spark, root).where(F.col("trade_date").cast("timestamp_ntz") >= cutoff)
    return metrics.rate(g, ["ticker"], F.col("is_anomaly"), "total_records", "anomaly_count",
                        "anomaly_rate_pct")


def rolling_dq_trend(spark: SparkSession, root: str, rows: int = 7) -> DataFrame:
    """Report 6: scorecard score per row with its mean over the ticker's last seven rows."""
    w = (Window.partitionBy("ticker").orderBy("report_date", "source_system")
         .rowsBetween(-(rows - 1), 0))
    return (scorecard(spark, root)
            .withColumn("rolling_7d_avg_dq_score", F.avg("dq_score").over(w))
            .select("report_date", "ticker", "source_system", "dq_score", "rolling_7d_avg_dq_score"))


def bar_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per source: landed keys, keys revised by later records, and the size of the revisions.

    A key is (ticker, trade day, source). Each distinct record id is one
    version; replays repeat a record id and are not versions. A corrected
    key has more than one version; its revision is the absolute change of
    close from the earliest to the newest version (by ingestion time, then
    record id). Two partial aggregations, so a key with many rows costs one
    row per task before the shuffle.
    """
    b = landed_bars(spark, root).withColumn("trade_day", strict_date("trade_date"))
    order = F.struct("ingestion_timestamp", "record_id")
    keys = (b.groupBy("source_system", "ticker", "trade_day")
            .agg(F.count_distinct("record_id").alias("_versions"),
                 F.min_by("close_price", order).alias("_first_close"),
                 F.max_by("close_price", order).alias("_last_close")))
    corrected = F.col("_versions") > 1
    return (keys.groupBy("source_system")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if(corrected).alias("corrected_keys"),
                 F.sum(F.col("_versions") - 1).alias("correction_records"),
                 F.avg(F.when(corrected, F.abs(F.col("_last_close") - F.col("_first_close"))))
                 .alias("mean_abs_close_revision"))
            .withColumn("corrected_key_pct", pct("corrected_keys", "keys"))
            .select("source_system", "keys", "corrected_keys", "correction_records",
                    "corrected_key_pct", "mean_abs_close_revision"))
