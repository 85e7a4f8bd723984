"""Batch writers for the quality layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.sinks.versioned import write_version


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in `df`, leaving the others.

    Replaying a batch rewrites its partition instead of adding a copy, so
    retries are safe. Nothing is written for an empty frame. Rows are
    rebalanced on the partition columns first: each partition gets few
    files, and adaptive execution splits a partition holding a large share
    of the rows across tasks.
    """
    (df.hint("rebalance", *partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def compact(df: DataFrame, root: str, max_records_per_file: int,
            partition_by: list[str] | None = None, fmt: str = "parquet") -> int:
    """Rewrite the rows of `df` into few files as a new version of `root`.

    Rows are rebalanced across tasks (by `partition_by` when given, which
    keeps each partition's rows together) and each file holds at most
    `max_records_per_file` rows. Values are copied unchanged: folders are named after copies of the
    partitioning columns, `by_<column>`, as a folder name cannot tell empty text from NULL. Returns the
    new version number; readers switch to it only once it is complete.
    """
    copies = {f"by_{c}": F.col(c) for c in partition_by or []}
    return write_version(df.withColumns(copies).hint("rebalance", *copies), root, fmt=fmt, partition_by=list(copies),
                         max_records_per_file=max_records_per_file)
