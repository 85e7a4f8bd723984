"""Membership of a key in a reference table, keeping the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.operators.sizing import join_small


def flag_known(df: DataFrame, ref: DataFrame, key: str = "ticker",
               ref_key: str | None = None, out_col: str = "is_known_ticker",
               broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add `out_col`: TRUE when `key` equals some reference value exactly.

    FALSE when it equals none and NULL when the key is NULL. The reference is
    reduced to distinct keys first, so listing a value twice never duplicates
    a row. The reference side is broadcast only after its distinct key count
    is checked against `broadcast_rows`; a larger list is shuffle-joined.
    """
    ref_key = ref_key or key
    marker = "_ref_hit"
    keys = (ref.where(F.col(ref_key).isNotNull())
            .select(F.col(ref_key).alias(key)).distinct()
            .withColumn(marker, F.lit(True)))
    joined = join_small(df, keys, on=[key], how="left", max_rows=broadcast_rows,
                        cut=False)
    return (joined
            .withColumn(out_col, F.when(F.col(key).isNull(), F.lit(None).cast("boolean"))
                        .otherwise(F.coalesce(F.col(marker), F.lit(False))))
            .drop(marker))


def flag_allowed(df: DataFrame, allowed: tuple[str, ...] | list[str],
                 key: str = "ticker", out_col: str = "is_valid_ticker") -> DataFrame:
    """Add `out_col`: exact, case-sensitive membership of `key` in a fixed list.

    NULL when the key is NULL. For lists of more than a few hundred values,
    keep them in a table and use `flag_known`.
    """
    return df.withColumn(out_col, F.col(key).isin(list(allowed)))
