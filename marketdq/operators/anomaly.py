"""Outlier detection on groups small enough for one window partition.

These operators serve tables with a bounded number of rows per key, such
as silver bars (one row per ticker and trading day). For unbounded groups
such as raw ticks, use `marketdq.operators.grouped`, which never brings a
whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def zscore_flags(df: DataFrame, keys: list[str], measures: dict[str, str],
                 threshold: float = 3.0) -> DataFrame:
    """Per-key mean, population deviation, z-score and flag for each measure.

    `measures` maps a column to the suffix of its output columns: mean_<s>,
    std_<s>, z_<s>. z is NULL when the deviation is NULL or 0; the flag
    `abs(z) >= threshold` is FALSE for a NULL z. All measures share one
    window, so Spark plans a single exchange and sort.
    """
    w = Window.partitionBy(*keys)
    out = {}
    for c, s in measures.items():
        x = F.col(c).cast("double")
        out[f"mean_{s}"] = F.avg(x).over(w)
        out[f"std_{s}"] = F.stddev_pop(x).over(w)
    df = df.withColumns(out)
    z = {}
    for c, s in measures.items():
        z[f"z_{s}"] = zscore(F.col(c).cast("double"), F.col(f"mean_{s}"), F.col(f"std_{s}"))
    return df.withColumns(z)


def zscore(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std, NULL when std is NULL or 0."""
    return F.when(std != 0, (x - mean) / std)


def flag(z: Column, threshold: float) -> Column:
    """abs(z) >= threshold, FALSE when z is NULL."""
    return F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False))


def outside_fences(x: Column, q1: Column, q3: Column, k: float = 1.5) -> Column:
    """Strictly below q1 - k*IQR or strictly above q3 + k*IQR; FALSE for NULL."""
    iqr = q3 - q1
    return F.coalesce((x < q1 - F.lit(k) * iqr) | (x > q3 + F.lit(k) * iqr), F.lit(False))


def iqr_flags(df: DataFrame, keys: list[str], measures: dict[str, str],
              k: float = 1.5) -> DataFrame:
    """Interpolated quartiles per key and fence outliers for each measure.

    `measures` maps a column to the prefix of <p>_q1, <p>_q3 and
    is_<p>_outlier. Quartiles are linearly interpolated between the sorted
    non-NULL values, as `percentile` computes them.
    """
    w = Window.partitionBy(*keys)
    qs = {}
    for c, p in measures.items():
        qs[f"_{p}_q"] = F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    df = df.withColumns(qs)
    out = {}
    for c, p in measures.items():
        out[f"{p}_q1"] = F.col(f"_{p}_q")[0]
        out[f"{p}_q3"] = F.col(f"_{p}_q")[1]
    df = df.withColumns(out).drop(*qs)
    return df.withColumns({
        f"is_{p}_outlier": outside_fences(F.col(c).cast("double"), F.col(f"{p}_q1"), F.col(f"{p}_q3"), k)
        for c, p in measures.items()})


def rolling_stats(df: DataFrame, keys: list[str], order_by: list[str],
                  measures: dict[str, str], rows: int = 7) -> DataFrame:
    """Moving mean and population deviation over the last `rows` rows per key.

    The frame is the current row and up to `rows - 1` rows before it, fewer
    at the start of a key. Outputs <s>_avg_<rows> and <s>_std_<rows>.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(-(rows - 1), 0)
    out = {}
    for c, s in measures.items():
        x = F.col(c).cast("double")
        out[f"{s}_avg_{rows}"] = F.avg(x).over(w)
        out[f"{s}_std_{rows}"] = F.stddev_pop(x).over(w)
    return df.withColumns(out)
