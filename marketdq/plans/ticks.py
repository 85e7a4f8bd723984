"""Reports and datasets over hub tick messages.

Each function takes a session and the folder holding the landed tables.
Ticks are decoded in batch with the same decoder the bronze stream uses,
so these reports agree with the bronze table row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdq.functions import pct
from marketdq.operators import grouped, metrics
from marketdq.operators.decode import EMPTY_BODY, decode_ticks
from marketdq.operators.sizing import materialize
from marketdq.sources.tables import TICK_MESSAGES, read_table

SYMBOL = ["symbol"]
SOURCE = ["source_system"]
TICK_FIELDS = ["symbol", "event_time", "price", "volume"]
ANOMALY_REASON = "price_zscore"


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TICK_MESSAGES)


DECODED_COLUMNS = ("seq_no", "hub_partition", "enqueued_time", "symbol", "event_time", "price",
                   "volume", "source_system", "corrupt_record", "decode_failure")


def decoded_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One decoded tick per hub message, undecodable ones included."""
    return decode_ticks(messages(spark, root)).select(*DECODED_COLUMNS)


def stored_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded ticks written once under the checkpoint folder, for reports that read them more than once."""
    return materialize(decoded_ticks(spark, root))


def failures_of(decoded: DataFrame) -> DataFrame:
    """Messages whose body does not decode cleanly, with the kind of failure and the text."""
    text = F.when(F.col("decode_failure") == EMPTY_BODY, F.lit("")).otherwise(F.col("corrupt_record"))
    return (decoded.where(F.col("decode_failure").isNotNull())
            .select("seq_no", "hub_partition", "enqueued_time",
                    F.col("decode_failure").alias("failure"), text.alias("body_text")))


def decode_failures(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of hub messages whose body does not decode cleanly."""
    return failures_of(decoded_ticks(spark, root))


def score_tick_prices(ticks: DataFrame, threshold: float = 3.0,
                      detected_at=None) -> DataFrame:
    """Gold ticks: z-score of each price against its symbol's whole history."""
    scored = grouped.zscores(ticks, SYMBOL, {"price": "price"}, threshold)
    return (scored
            .withColumns({
                "z_score": F.col("z_price"),
                "is_anomaly": F.col("is_price_anomaly"),
                "anomaly_reason": F.when(F.col("is_price_anomaly"), F.lit(ANOMALY_REASON)),
                "anomaly_detected_ts": detected_at if detected_at is not None else F.current_timestamp(),
            })
            .select("seq_no", "symbol", "event_time", "price", "volume", "source_system",
                    F.col("mean_price"), F.col("std_price"), "z_score", "is_anomaly",
                    "anomaly_reason", "anomaly_detected_ts"))


def gold_ticks(spark: SparkSession, root: str) -> DataFrame:
    return score_tick_prices(stored_ticks(spark, root))


# Each report below is a function of decoded ticks: the bronze tick table in
# production, or `decoded_ticks` derived from the hub messages. The
# functions taking (spark, root) derive the ticks and call them.

def price_volume_anomalies_of(ticks: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Z-score outliers of price and of volume per symbol, with their OR."""
    t = ticks.select("seq_no", "symbol", "price", "volume")
    s = grouped.zscores(t, SYMBOL, {"price": "price", "volume": "volume"}, threshold)
    return s.select("seq_no", "symbol", "price", "volume", "z_price", "z_volume",
                    "is_price_anomaly", "is_volume_anomaly",
                    (F.col("is_price_anomaly") | F.col("is_volume_anomaly")).alias("is_anomaly"))


def iqr_price_anomalies_of(ticks: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact quartile-fence price outliers per symbol, hot symbols included."""
    t = ticks.select("seq_no", "symbol", "price")
    q = grouped.exact_quartiles(t, SYMBOL, "price", tiebreak="seq_no")
    return (grouped.quartile_flags(t, q, SYMBOL, "price", k)
            .select("seq_no", "symbol", "price", F.col("q1").alias("price_q1"),
                    F.col("q3").alias("price_q3"), "is_iqr_anomaly"))


def iqr_price_anomalies_approx_of(ticks: DataFrame, k: float = 1.5,
                                  accuracy: int = 10_000) -> DataFrame:
    """Quartile-fence price outliers from approximate quartiles with bounded rank error."""
    t = ticks.select("seq_no", "symbol", "price")
    q = grouped.approx_quartiles(t, SYMBOL, "price", accuracy)
    return (grouped.quartile_flags(t, q, SYMBOL, "price", k)
            .select("seq_no", "symbol", "price", F.col("q1").alias("price_q1"),
                    F.col("q3").alias("price_q3"), "is_iqr_anomaly"))


def rolling_price_stats_of(ticks: DataFrame, rows: int = 7,
                           bucket_rows: int = 1_000_000) -> DataFrame:
    """Seven-message moving mean and deviation of price per symbol, in event-time order.

    Messages without a symbol or event time are left out.
    """
    t = (ticks.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
         .select("seq_no", "symbol", "event_time", "price"))
    out = grouped.rolling_by_rank(t, SYMBOL, ["event_time", "seq_no"], "price", rows, bucket_rows)
    return out.select("seq_no", "symbol", "event_time", "price",
                      F.col("_avg").alias(f"price_avg_{rows}"),
                      F.col("_std").alias(f"price_std_{rows}"))


def tick_null_profile_of(ticks: DataFrame) -> DataFrame:
    """Count and share of messages missing each decoded field, per source."""
    prof = metrics.null_profile(ticks, SOURCE, TICK_FIELDS, nan_columns=["price", "volume"])
    return prof.select("source_system", F.col("column_name").alias("field_name"),
                       F.col("_rows").alias("total_records"), "null_count",
                       pct("null_count", "_rows").alias("null_pct"))


def tick_duplicate_rate_of(ticks: DataFrame, lg_k: int | None = None) -> DataFrame:
    """Messages repeating a symbol and event time, per source.

    With `lg_k`, distinct keys are estimated by a fixed-size HyperLogLog
    sketch; lg_k = 16 gives a relative standard error near 0.4%.
    """
    return metrics.duplicate_rate(ticks, [F.col("symbol"), F.col("event_time")], SOURCE,
                                  overall=False, approx_lg_k=lg_k)


def tick_anomaly_rate_of(gold: DataFrame) -> DataFrame:
    """Count and share of gold ticks flagged as price anomalies, per symbol."""
    return metrics.rate(gold, SYMBOL, F.col("is_anomaly"), "total_records", "anomaly_count",
                        "anomaly_rate_pct")


def tick_scorecard_of(gold: DataFrame) -> DataFrame:
    """Counts and clean score per UTC event date, symbol and source over gold ticks."""
    g = (gold.where(F.col("event_time").isNotNull())
         .withColumn("report_date",
                     F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("event_time")))))
    return metrics.scorecard(g, ["report_date", "symbol", "source_system"])


# Lateness buckets by hours between event time and hub acceptance, in order.
LATENESS_BUCKETS = (("on_time", 1), ("late_1h_6h", 6), ("late_6h_24h", 24), ("late_24h_72h", 72))


def tick_late_arrivals_of(ticks: DataFrame) -> DataFrame:
    """Messages per source and lateness bucket, with their share of the source.

    Lateness is the time from a tick's event time to its acceptance by the
    hub. Buckets: `ahead` when accepted before the event time, then
    on_time under an hour, 1-6 h, 6-24 h, 24-72 h and `late_over_72h`;
    `no_event_time` when the event time is missing. Late feeds show here
    before they distort a day's scorecard.
    """
    hours = (F.unix_micros("enqueued_time") - F.unix_micros("event_time")) / F.lit(3_600_000_000)
    bucket = F.when(F.col("event_time").isNull(), F.lit("no_event_time")).when(hours < 0, F.lit("ahead"))
    for name, limit in LATENESS_BUCKETS:
        bucket = bucket.when(hours < limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("late_over_72h"))
    counts = (ticks.withColumns({"lateness_bucket": bucket, "_hours": hours})
              .groupBy("source_system", "lateness_bucket")
              .agg(F.count(F.lit(1)).alias("message_count"),
                   F.max("_hours").alias("max_lateness_hours")))
    total = Window.partitionBy("source_system")
    return (counts.withColumn("share_pct", pct("message_count", F.sum("message_count").over(total)))
            .select("source_system", "lateness_bucket", "message_count", "share_pct",
                    "max_lateness_hours"))


def price_volume_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Z-score outliers of price and of volume per symbol over all hub messages."""
    return price_volume_anomalies_of(stored_ticks(spark, root), threshold)


def iqr_price_anomalies(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Exact quartile-fence price outliers per symbol over all hub messages."""
    return iqr_price_anomalies_of(stored_ticks(spark, root), k)


def iqr_price_anomalies_approx(spark: SparkSession, root: str, k: float = 1.5,
                               accuracy: int = 10_000) -> DataFrame:
    """Sketched quartile-fence price outliers per symbol over all hub messages."""
    return iqr_price_anomalies_approx_of(stored_ticks(spark, root), k, accuracy)


def rolling_price_stats(spark: SparkSession, root: str, rows: int = 7,
                        bucket_rows: int = 1_000_000) -> DataFrame:
    """Seven-message moving price statistics per symbol over all hub messages."""
    return rolling_price_stats_of(stored_ticks(spark, root), rows, bucket_rows)


def tick_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing decoded fields per source over all hub messages."""
    return tick_null_profile_of(decoded_ticks(spark, root))


def tick_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Exact re-send and correction rate per source over all hub messages."""
    return tick_duplicate_rate_of(decoded_ticks(spark, root))


def tick_duplicate_rate_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Re-send and correction rate per source with sketched distinct counts."""
    return tick_duplicate_rate_of(decoded_ticks(spark, root), lg_k)


def tick_anomaly_rate_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Price anomaly count and share per symbol over gold ticks."""
    return tick_anomaly_rate_of(gold_ticks(spark, root))


def tick_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The tick scorecard over gold ticks of all hub messages."""
    return tick_scorecard_of(gold_ticks(spark, root))


def tick_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lateness buckets per source over all hub messages."""
    return tick_late_arrivals_of(decoded_ticks(spark, root))
