"""Batch scans of the landed tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_MESSAGES = "tick_messages"
BAR_LANDING = "bar_landing"
BAR_CSV_LINES = "bar_csv_lines"
TICKER_REFERENCE = "ticker_reference"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Unique or near-unique columns that spread each landed table evenly.
SPREAD_KEYS = {TICK_MESSAGES: "seq_no", BAR_LANDING: "record_id", BAR_CSV_LINES: "line_id"}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table; column pruning and filters reach the file scan."""
    df = spark.read.format(fmt).load(table_path(root, name))
    key = SPREAD_KEYS.get(name)
    return spread(df, key) if key else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute a scan that yields fewer tasks than the cluster has cores.

    Landed tables normally arrive as many files, which Spark already reads
    in parallel; a table stored as one large row group would otherwise be
    decoded and validated by a single task. Hashing on a unique key keeps a
    recomputed partition identical to the lost one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a whole layer table by path."""
    return spark.read.format(fmt).load(path)
