"""The corpus tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan `<root>/<name>.parquet`, a file or a folder of files on any storage Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
