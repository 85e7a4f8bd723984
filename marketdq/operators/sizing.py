"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.session import work_folder


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing `df` as a Parquet table under the checkpoint folder.

    The written table survives the loss of the executors that computed it,
    unlike cached or locally checkpointed blocks, and reads back columnar
    with pruning, which row-serialized RDD checkpoints do not.
    """
    path = work_folder(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               max_rows: int = 2_000_000, null_safe: bool = False,
               cut: bool = True) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only when it is proven small.

    `small` is counted, after a checkpoint when `cut` is set (use it when
    `small` is an expensive aggregate of `big`, so it is computed once); at
    most `max_rows` rows it is broadcast, so `big` is never shuffled. Beyond that, a shuffle join is
    planned, and adaptive execution splits any skewed key partitions.
    With `null_safe`, NULL keys match each other, so a NULL group gets its
    own statistics like any other value.
    """
    side = materialize(small) if cut else small
    if side.count() <= max_rows:
        side = F.broadcast(side)
    if not null_safe:
        return big.join(side, on=on, how=how)
    # Rename the small side's keys so that every column resolves by name,
    # even when `small` is an aggregate of `big` itself.
    renamed = {k: f"_rhs_{k}" for k in on}
    side = side.withColumnsRenamed(renamed)
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()])
    return big.join(side, cond, how).drop(*renamed.values())
