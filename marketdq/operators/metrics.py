"""Quality metrics: scores, profiles, rates and alerts.

All are single-pass grouped aggregates: Spark computes partial aggregates
in each task before the shuffle, so a hot group costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.functions import pct
from marketdq.functions.rules import ALL_RULES, RULE_LABELS
from marketdq.operators.validate import VERDICT


def validity_score(validated: DataFrame, by: list[str], verdict_col: str = VERDICT,
                   total: str = "total_records", valid: str = "valid_records",
                   score: str = "dq_score") -> DataFrame:
    """Share of rows whose verdict is TRUE, per group, from 0 to 100."""
    return (validated.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(total),
                 F.count_if(F.col(verdict_col).eqNullSafe(True)).alias(valid))
            .withColumn(score, pct(valid, total)))


def dq_score(validated: DataFrame, verdict_col: str = VERDICT) -> DataFrame:
    """One row: the share of TRUE verdicts over all rows, 0.0 for empty input."""
    return validity_score(validated, [], verdict_col).withColumn(
        "dq_score", F.coalesce(F.col("dq_score"), F.lit(0.0)))


def null_profile(df: DataFrame, by: list[str], columns: list[str],
                 nan_columns: list[str]) -> DataFrame:
    """Count and share of NULL (or NaN, for `nan_columns`) values per column.

    One aggregate pass, then an unpivot to one row per group and column;
    columns with no NULLs keep a zero row.
    """
    def missing(c: str) -> Column:
        col = F.col(c)
        return col.isNull() | F.isnan(col) if c in nan_columns else col.isNull()

    wide = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = wide.select(
        *by, "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(columns)])).alias("_p"))
    return stacked.select(*by, "_rows", "_p.column_name", "_p.null_count")


def record_completeness(df: DataFrame, fields: list[str], out_col: str = "completeness_pct") -> DataFrame:
    """Percentage of `fields` that are present in each row."""
    n_present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in fields])
    return df.withColumn(out_col, pct(n_present, F.lit(len(fields))))


def duplicate_rate(df: DataFrame, keys: list[Column], by: list[str],
                   overall: bool = True, approx_lg_k: int | None = None) -> DataFrame:
    """Rows minus distinct keys, as a share of rows, per group and overall.

    A NULL part of a key counts as one value. With `approx_lg_k`, distinct
    keys are estimated by a HyperLogLog sketch of 2^lg_k buckets over a
    64-bit hash of the key (relative standard error about 1.04 / 2^(lg_k/2));
    the sketch per group has a fixed size and merges across tasks.
    """
    if approx_lg_k:
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*keys), approx_lg_k))
    else:
        distinct = F.count_distinct(F.struct(*keys))
    aggs = [F.count(F.lit(1)).alias("total_records"), distinct.alias("distinct_keys")]
    if overall and len(by) == 1:
        # One scan for both levels; the total row has a NULL group value.
        out = df.rollup(*by).agg(*aggs)
    elif overall:
        out = reduce(DataFrame.unionByName, [
            df.groupBy(*by).agg(*aggs),
            df.agg(*aggs).select(*[F.lit(None).cast("string").alias(c) for c in by],
                                 "total_records", "distinct_keys")])
    else:
        out = df.groupBy(*by).agg(*aggs)
    dup = F.greatest(F.col("total_records") - F.col("distinct_keys"), F.lit(0))
    return (out.withColumn("duplicate_records", dup)
            .withColumn("duplicate_rate_pct", pct("duplicate_records", "total_records")))


def rule_outcomes(validated: DataFrame, by: list[str],
                  rule_names: tuple[str, ...] = ALL_RULES) -> DataFrame:
    """Pass, fail and unknown counts of every rule, one row per group and rule."""
    aggs = []
    for i, r in enumerate(rule_names):
        c = F.col(r)
        aggs += [F.count_if(c.eqNullSafe(True)).alias(f"_p{i}"),
                 F.count_if(c.eqNullSafe(False)).alias(f"_f{i}"),
                 F.count_if(c.isNull()).alias(f"_u{i}")]
    wide = validated.groupBy(*by).agg(*aggs)
    stacked = wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule_name"), F.col(f"_p{i}").alias("passed_count"),
                 F.col(f"_f{i}").alias("failed_count"), F.col(f"_u{i}").alias("unknown_count"))
        for i, r in enumerate(rule_names)])).alias("_r"))
    return stacked.select(*by, "_r.*")


def rule_violations(validated: DataFrame, labels: dict[str, str] = RULE_LABELS) -> DataFrame:
    """FALSE count of each row rule: one scan, always one row per rule."""
    wide = validated.agg(*[F.count_if(F.col(r).eqNullSafe(False)).alias(f"_v{i}")
                           for i, r in enumerate(labels)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("rule_name"), F.col(f"_v{i}").alias("violation_count"))
        for i, label in enumerate(labels.values())])).alias("_r")).select("_r.*")


def rate(df: DataFrame, by: list[str], flag: Column, total: str, count: str,
         rate_col: str) -> DataFrame:
    """Count of rows where `flag` is TRUE and its share of rows, per group."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(total), F.count_if(flag.eqNullSafe(True)).alias(count))
            .withColumn(rate_col, pct(count, total)))


def scorecard(scored: DataFrame, by: list[str], flag_col: str = "is_anomaly") -> DataFrame:
    """Total, anomalous and clean counts and a 0-100 clean score per group."""
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(F.col(flag_col).eqNullSafe(True)).alias("anomaly_count"))
            .withColumn("clean_count", F.col("total_records") - F.col("anomaly_count"))
            .withColumn("dq_score", pct("clean_count", "total_records")))


def threshold_alerts(metrics: DataFrame, by: list[str],
                     rules: dict[str, tuple[str, float]]) -> DataFrame:
    """One row per group and metric that breaches its threshold.

    `rules` maps a metric column to (`"below"` or `"above"`, threshold). A
    value equal to its threshold, or a missing value, is no breach.
    """
    stacked = metrics.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 F.lit(float(t)).alias("threshold"),
                 ((F.col(m) < t) if side == "below" else (F.col(m) > t)).alias("_breach"))
        for m, (side, t) in rules.items()])).alias("_a"))
    return (stacked.select(*by, "_a.*").where(F.col("_breach").eqNullSafe(True))
            .drop("_breach"))


def ingestion_spread(df: DataFrame, by: list[str], ts_col: str = "ingestion_timestamp",
                     sla_minutes: int = 5) -> DataFrame:
    """First and last ingestion time per group, whole minutes between them, rows and SLA status.

    Both ends are truncated to the minute before subtracting, so 10:00:59 to
    10:06:00 is 6 minutes and 10:00:00 to 10:05:59 is 5. PASS when the
    spread is at most `sla_minutes`.
    """
    out = df.groupBy(*by).agg(F.min(ts_col).alias("pipeline_start"),
                              F.max(ts_col).alias("pipeline_end"),
                              F.count(F.lit(1)).alias("records_processed"))
    minutes = ((F.unix_seconds(F.date_trunc("minute", F.col("pipeline_end")))
                - F.unix_seconds(F.date_trunc("minute", F.col("pipeline_start")))) / 60).cast("long")
    return (out.withColumn("duration_minutes", minutes)
            .withColumn("sla_status", F.when(F.col("duration_minutes") <= sla_minutes, F.lit("PASS"))
                        .otherwise(F.lit("FAIL"))))
