"""The medallion layers of daily bars, built lazily from the landed tables.

landed bars -> validated (rules and verdict on every row) -> silver (newest
valid version per ticker and day) -> gold (outlier flags) -> scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.operators.anomaly import flag, zscore_flags
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.metrics import scorecard
from marketdq.operators.validate import valid_records, validate_bars
from marketdq.sources.tables import BAR_LANDING, TICKER_REFERENCE, read_table

SILVER_KEY = ["ticker", "trade_date"]
# Newest ingestion wins; a tie goes to the larger record id.
SILVER_ORDER = ["ingestion_timestamp", "record_id"]
SILVER_COLUMNS = (
    "ticker", "trade_date", "open_price", "close_price", "high_price", "low_price",
    "volume", "source_system", "record_id", "ingestion_timestamp", "batch_id",
)
GOLD_COLUMNS = (
    "ticker", "trade_date", "source_system", "close_price", "volume",
    "mean_close", "std_close", "z_close", "mean_volume", "std_volume", "z_volume",
    "is_price_anomaly", "is_volume_anomaly", "is_anomaly",
)
SCORECARD_COLUMNS = ("report_date", "ticker", "source_system", "total_records",
                     "anomaly_count", "clean_count", "dq_score")


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BAR_LANDING)


def ticker_reference(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TICKER_REFERENCE)


def validated_bars(spark: SparkSession, root: str) -> DataFrame:
    return validate_bars(landed_bars(spark, root), ticker_reference(spark, root))


def silver_from_validated(validated: DataFrame) -> DataFrame:
    """Newest TRUE row per (ticker, trade_date); sources do not split a key."""
    return latest_per_key(valid_records(validated), SILVER_KEY, SILVER_ORDER).select(*SILVER_COLUMNS)


def silver_bars(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_validated(validated_bars(spark, root))


def gold_from_silver(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Z-scores of close and volume per ticker over all its silver rows.

    A silver ticker has at most one row per trading day, so its window
    partition stays bounded however large the table grows.
    """
    scored = zscore_flags(silver, ["ticker"], {"close_price": "close", "volume": "volume"})
    return (scored
            .withColumns({
                "is_price_anomaly": flag(F.col("z_close"), threshold),
                "is_volume_anomaly": flag(F.col("z_volume"), threshold),
            })
            .withColumn("is_anomaly", F.col("is_price_anomaly") | F.col("is_volume_anomaly"))
            .select(*GOLD_COLUMNS))


def scorecard_from_gold(gold: DataFrame) -> DataFrame:
    """Counts and clean score per trade date, ticker and source."""
    return (scorecard(gold.withColumn("report_date", F.col("trade_date")),
                      ["report_date", "ticker", "source_system"])
            .select(*SCORECARD_COLUMNS))
