"""Keep the newest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by `order_by`, compared in turn, descending.

    NULL keys group together. NULL ordering values lose. Written as
    `row_number() == 1`, which Spark plans with a partial group limit before
    the shuffle: each task keeps one row per key, so a key holding a large
    share of the rows never reaches one task whole.
    """
    rank = "_version_rank"
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) == 1)
            .drop(rank))
