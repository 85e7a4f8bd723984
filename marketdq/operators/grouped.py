"""Per-group statistics for groups of any size, such as all ticks of a symbol.

A window over a key brings every row of that key to one task, which fails
when one symbol holds a large share of the data. These operators instead
use partial aggregation, bounded sketches, or a range-partitioned global
sort in which a hot key spans many tasks. Group results are attached to
rows with a join whose small side is broadcast only after it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdq.operators.anomaly import outside_fences, zscore
from marketdq.operators.sizing import join_small, materialize

BROADCAST_ROWS = 2_000_000


def attach_group_stats(df: DataFrame, keys: list[str], aggs: list[Column],
                       max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Aggregate `aggs` per key and join them back to every row, NULL keys included."""
    stats = df.groupBy(*keys).agg(*aggs)
    return join_small(df, stats, on=keys, how="left", max_rows=max_rows, null_safe=True)


def zscores(df: DataFrame, keys: list[str], measures: dict[str, str],
            threshold: float = 3.0, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mean, population deviation and z-score of each measure per key.

    NULL and NaN values are skipped by the statistics and get a NULL z.
    `measures` maps a column to its suffix: mean_<s>, std_<s>, z_<s> and the
    flag is_<s>_anomaly (abs(z) >= threshold, FALSE for a NULL z).
    """
    usable = {c: F.when(~F.isnan(F.col(c)), F.col(c).cast("double")) for c in measures}
    aggs = []
    for c, s in measures.items():
        aggs += [F.avg(usable[c]).alias(f"mean_{s}"), F.stddev_pop(usable[c]).alias(f"std_{s}")]
    out = attach_group_stats(df, keys, aggs, max_rows)
    cols = {}
    for c, s in measures.items():
        z = zscore(usable[c], F.col(f"mean_{s}"), F.col(f"std_{s}"))
        cols[f"z_{s}"] = z
        cols[f"is_{s}_anomaly"] = F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False))
    return out.withColumns(cols)


def global_rank(df: DataFrame, keys: list[str], order_by: list[str],
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add `_rank`, the 0-based position of each row within its key, and `_n`.

    The rows are range-partitioned and sorted on (keys, order_by), so a key
    with many rows spans many tasks; `order_by` should end in a unique
    column so that equal values spread too. Each task numbers its rows in
    sorted order; per-(key, task) counts, a tiny table, give each task's
    offset within the key. The sorted rows are checkpointed so that both
    passes see the same partitioning.
    """
    sort_cols = [*keys, *order_by]
    ordered = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    chunks = ordered.groupBy(*keys, "_pid").agg(F.min("_pos").alias("_first"),
                                                F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys))))
    ranked = join_small(ordered, chunks, on=[*keys, "_pid"], how="inner",
                        max_rows=max_rows, null_safe=True)
    return (ranked.withColumn("_rank", F.col("_start") + F.col("_pos") - F.col("_first"))
            .drop("_pid", "_pos", "_first", "_cnt", "_start"))


def exact_quartiles(df: DataFrame, keys: list[str], value: str, tiebreak: str,
                    max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Interpolated 0.25 and 0.75 quantiles of `value` per key, exactly.

    NULL and NaN values are left out. The p-quantile sits at 0-based
    position p * (n - 1) of the sorted values, interpolated between its
    floor and ceiling. Only the rows at those four positions per key are
    picked out of the global sort, so no task ever holds a whole key.
    Returns one row per key with values: keys, q1, q3.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(*keys, value, tiebreak)
    ranked = global_rank(vals, keys, [value, tiebreak], max_rows)
    wanted = {}
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("_n") - 1)
        wanted[f"_{name}_lo"] = F.floor(pos)
        wanted[f"_{name}_hi"] = F.ceil(pos)
        wanted[f"_{name}_pos"] = pos
    ranked = ranked.withColumns(wanted)
    hit = F.lit(False)
    for name in ("q1", "q3"):
        hit = hit | (F.col("_rank") == F.col(f"_{name}_lo")) | (F.col("_rank") == F.col(f"_{name}_hi"))
    picked = ranked.where(hit)
    out = []
    for name in ("q1", "q3"):
        lo_v = F.max(F.when(F.col("_rank") == F.col(f"_{name}_lo"), F.col(value)))
        hi_v = F.max(F.when(F.col("_rank") == F.col(f"_{name}_hi"), F.col(value)))
        lo_i, hi_i, pos = (F.first(F.col(f"_{name}_{s}")) for s in ("lo", "hi", "pos"))
        out.append(F.when(hi_i == lo_i, lo_v)
                   .otherwise((hi_i - pos) * lo_v + (pos - lo_i) * hi_v).alias(name))
    return picked.groupBy(*keys).agg(*out)


def approx_quartiles(df: DataFrame, keys: list[str], value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.25 and 0.75 quantiles per key from a bounded-size sketch.

    Each returned value is a real value of the key whose rank is within
    n / accuracy of the exact rank; the sketch merges partially per task.
    """
    v = F.when(~F.isnan(F.col(value)), F.col(value).cast("double"))
    q = F.percentile_approx(v, [0.25, 0.75], accuracy)
    return (df.groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))


def quartile_flags(df: DataFrame, quartiles: DataFrame, keys: list[str], value: str,
                   k: float = 1.5, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join per-key quartiles to rows and flag values outside the fences."""
    out = join_small(df, quartiles, on=keys, how="left", max_rows=max_rows, null_safe=True)
    x = F.when(~F.isnan(F.col(value)), F.col(value))
    return out.withColumn("is_iqr_anomaly", outside_fences(x, F.col("q1"), F.col("q3"), k))


def rolling_by_rank(df: DataFrame, keys: list[str], order_by: list[str], value: str,
                    rows: int = 7, bucket_rows: int = 1_000_000,
                    max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Moving mean and population deviation over the last `rows` rows per key.

    Rows are numbered within their key by a global sort, then cut into
    buckets of `bucket_rows` consecutive rows; each row is also copied into
    the later buckets whose rows have it in their frame, so each bucket's
    window sees whole frames while no window partition exceeds
    `bucket_rows + rows - 1` rows. NULL and NaN values keep their place in the frame but are skipped
    by the statistics. Adds `_avg` and `_std` columns.
    """
    ranked = global_rank(df, keys, order_by, max_rows)
    ranked = ranked.withColumn("_bucket", F.floor(F.col("_rank") / bucket_rows))
    # A row is inside the frames of the next `rows - 1` rows; copy it into
    # every later bucket holding one of them.
    last = F.floor((F.col("_rank") + (rows - 1)) / bucket_rows)
    halo = (ranked.where(last > F.col("_bucket"))
            .withColumn("_bucket", F.explode(F.sequence(F.col("_bucket") + 1, last)))
            .withColumn("_halo", F.lit(True)))
    both = ranked.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_rank").rowsBetween(-(rows - 1), 0))
    x = F.when(~F.isnan(F.col(value)), F.col(value).cast("double"))
    return (both.withColumns({"_avg": F.avg(x).over(w), "_std": F.stddev_pop(x).over(w)})
            .where(~F.col("_halo"))
            .drop("_halo", "_bucket", "_rank", "_n"))
