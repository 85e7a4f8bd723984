"""Writing jobs: silver refresh and upsert, gold scoring and the daily run.

Jobs take their input frames and output folders as arguments. Each writes
its tables so that a retry or replay leaves them as a single clean run
would: quarantine and metrics are replaced per batch, and silver, gold and
the scorecard are written as new complete versions. A batch counts as done
only once its score is recorded, which is the last write of its run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.functions import pct
from marketdq.functions.columns import strict_date
from marketdq.functions.rules import ALL_RULES
from marketdq.operators import metrics
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.enforce import PRICE_COLUMNS
from marketdq.operators.sizing import join_small, materialize
from marketdq.operators.validate import quarantine_records, valid_records, validate_bars
from marketdq.plans.layers import (
    GOLD_COLUMNS,
    SCORECARD_COLUMNS,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_ORDER,
    gold_from_silver,
    scorecard_from_gold,
    silver_from_validated,
)
from marketdq.plans.schemas import QUARANTINE_SCHEMA, RECALL_SCHEMA, RECOVERY_SCHEMA, SILVER_SCHEMA
from marketdq.plans.ticks import score_tick_prices
from marketdq.sinks.steps import read_steps
from marketdq.sinks.storage import exists
from marketdq.sinks.versioned import (
    current_version,
    read_current,
    replace_keyed_rows,
    version_path,
    write_version,
)
from marketdq.sinks.writers import overwrite_partitions

VALIDATED_COLUMNS = (
    "record_id", "ticker", "open_price", "close_price", "high_price", "low_price", "volume",
    "trade_date", "source_system", "ingestion_timestamp", "batch_id", *ALL_RULES, "is_valid_record",
)
QUARANTINE_COLUMNS = (*VALIDATED_COLUMNS, "failed_rules", "quarantine_reason", "quarantine_timestamp")
PROFILED_COLUMNS = ["ticker", "trade_date", "open_price", "close_price", "high_price",
                    "low_price", "volume"]


@dataclass(frozen=True)
class QualityTables:
    """Folders of the tables one quality deployment writes."""
    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def batch_scores(self) -> str:
        return f"{self.root}/metrics/batch_scores"

    @property
    def null_profile(self) -> str:
        return f"{self.root}/metrics/null_profile"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def scorecard(self) -> str:
        return f"{self.root}/scorecard"

    @property
    def scored_silver(self) -> str:
        """Which silver version the scorecard was built from."""
        return f"{self.root}/scored_silver"

    @property
    def recoveries(self) -> str:
        """Quarantined records that were repaired and merged into silver."""
        return f"{self.root}/recoveries"

    @property
    def recalls(self) -> str:
        """Deliveries that a vendor withdrew: source, first and last batch."""
        return f"{self.root}/recalls"


def _clock(at: datetime | None) -> Column:
    return F.lit(at or datetime.now(timezone.utc)).cast("timestamp")


def read_silver(spark: SparkSession, tables: QualityTables) -> DataFrame | None:
    return read_current(spark, tables.silver, SILVER_SCHEMA)


def read_quarantine(spark: SparkSession, tables: QualityTables) -> DataFrame:
    """The quarantined rows, without the marks of batches that have none left."""
    return (spark.read.schema(QUARANTINE_SCHEMA).parquet(tables.quarantine).select(*QUARANTINE_COLUMNS)
            .where(~F.col("is_valid_record").eqNullSafe(True)))


def write_quarantine(validated: DataFrame, path: str, parts: list[str], at: datetime | None) -> None:
    """Replace the quarantine partitions of all batches in `validated`.

    A partition whose rows have all become valid is replaced by one row
    that holds nothing but a TRUE verdict, which readers leave out.
    """
    spark = validated.sparkSession
    bad = quarantine_records(validated, ALL_RULES, quarantined_at=_clock(at))
    rows = bad.select(*dict.fromkeys([*QUARANTINE_COLUMNS, *parts]))
    if exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*parts).distinct()
        failing = F.count_if(~F.col("is_valid_record").eqNullSafe(True))
        clean = validated.groupBy(*parts).agg(failing.alias("_bad")).where("_bad = 0")
        marks = (join_small(clean, stored, on=parts, how="left_semi", null_safe=True)
                 .select(*parts, F.lit(True).alias("is_valid_record")))
        rows = rows.unionByName(marks, allowMissingColumns=True)
    overwrite_partitions(rows, path, parts)


def merge_into_silver(spark: SparkSession, tables: QualityTables, validated: DataFrame,
                      broadcast_keys: int = 2_000_000) -> int:
    """Write a new silver version: per key, the newest of the stored and new TRUE rows.

    New keys are inserted and unmatched silver rows stay as they are. When
    no new row wins, nothing is written and the current version stays. When the batch's keys
    are few enough to broadcast, stored rows of other keys pass through
    without a shuffle.
    """
    incoming = silver_from_validated(validated)
    current = read_silver(spark, tables)
    if current is None:
        return write_version(incoming, tables.silver)
    incoming = materialize(incoming)
    few = incoming.count() <= broadcast_keys

    def keys(df: DataFrame) -> DataFrame:
        return F.broadcast(df.select(*SILVER_KEY)) if few else df.select(*SILVER_KEY)

    stored = (current.join(keys(incoming), SILVER_KEY, "left_semi")
              .select(*SILVER_KEY, F.struct(*SILVER_ORDER).alias("_stored")))
    wins = F.col("_stored").isNull() | (F.struct(*SILVER_ORDER) > F.col("_stored"))
    winners = materialize(incoming.join(stored, SILVER_KEY, "left").where(wins).select(*SILVER_COLUMNS))
    if winners.isEmpty():
        return current_version(spark, tables.silver)
    merged = current.join(keys(winners), SILVER_KEY, "left_anti").select(*SILVER_COLUMNS).unionByName(winners)
    return write_version(merged, tables.silver)


def without_recalled(spark: SparkSession, tables: QualityTables, rows: DataFrame) -> DataFrame:
    """The rows that no recall covers."""
    recalls = read_steps(spark, tables.recalls, RECALL_SCHEMA)
    covered = ((F.col("source_system") == F.col("recalled_source"))
               & F.col("batch_id").between(F.col("first_batch"), F.col("last_batch")))
    return rows.join(F.broadcast(recalls), covered, "left_anti")  # one row per recall order


def rebuild_keys(spark: SparkSession, tables: QualityTables, keys: DataFrame, landed: DataFrame,
                 reference: DataFrame) -> int:
    """Write a new silver version in which the given tickers and days hold their best row, if any.

    These are the valid landed rows and the repaired ones.
    """
    rows = landed.withColumn("_day", strict_date("trade_date"))
    rows = join_small(rows, keys.withColumnRenamed("trade_date", "_day"), on=["ticker", "_day"], how="left_semi", cut=False)
    repaired = read_steps(spark, tables.recoveries, RECOVERY_SCHEMA).join(keys, SILVER_KEY, "left_semi")
    valid = valid_records(validate_bars(rows.drop("_day"), reference)).select(*SILVER_COLUMNS)
    offered = without_recalled(spark, tables, valid.unionByName(repaired.select(*SILVER_COLUMNS)))
    best = latest_per_key(offered, SILVER_KEY, SILVER_ORDER)
    rest = join_small(read_silver(spark, tables), keys, on=SILVER_KEY, how="left_anti", cut=False)
    return write_version(rest.select(*SILVER_COLUMNS).unionByName(best), tables.silver)


def take_out_failed(spark: SparkSession, tables: QualityTables, validated: DataFrame, landed: DataFrame,
                    reference: DataFrame) -> None:
    """Take bars out of silver that no longer pass, and put back the best landed row of their keys.

    A record stays if it was repaired on its way into silver.
    """
    silver = read_silver(spark, tables)
    if silver is None:
        return
    repaired = read_steps(spark, tables.recoveries, RECOVERY_SCHEMA).select("record_id")
    failed = (validated.where(~F.col("is_valid_record").eqNullSafe(True)).select("record_id", "batch_id").distinct()
              .join(repaired, "record_id", "left_anti"))
    gone = materialize(join_small(silver, failed, on=["record_id", "batch_id"], how="left_semi", null_safe=True).select(*SILVER_KEY))
    if not gone.isEmpty():
        rebuild_keys(spark, tables, gone, landed, reference)


def silver_step(spark: SparkSession, landed: DataFrame, reference: DataFrame,
                tables: QualityTables, at: datetime | None = None,
                partition_values: dict | None = None,
                broadcast_keys: int = 2_000_000, all_landed: DataFrame | None = None) -> dict:
    """Enforce, validate, record metrics, quarantine and merge one set of landed batches.

    The validated rows are persisted once and feed every output. Quarantine
    and metrics are kept by `batch_id`, then by the keys of
    `partition_values` (constant columns such as a micro-batch id), so a
    rewrite replaces exactly what this input produced. The score comes last, so a run
    that fails before it leaves the batches pending. Given `all_landed`, rows that were valid before and
    no longer are leave silver, and the best other row of their key takes their place. Returns
    the number of batches and quarantined rows, and the silver version
    (None when the input held no rows).
    """
    extra = {k: F.lit(v) for k, v in (partition_values or {}).items()}
    parts = ["batch_id", *extra]
    landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
    validated = validate_bars(landed, reference).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = materialize(metrics.validity_score(validated, ["batch_id"]))
        summary = scores.agg(F.count(F.lit(1)).alias("batches"),
                             F.sum(F.col("total_records") - F.col("valid_records")).alias("bad")).first()
        if not summary["batches"]:
            return {"batches": 0, "quarantined": 0, "silver_version": None}
        profile = metrics.null_profile(landed, ["batch_id"], PROFILED_COLUMNS,
                                       nan_columns=list(PRICE_COLUMNS))
        replace_keyed_rows(profile.select("batch_id", "column_name", "null_count",
                                          pct("null_count", "_rows").alias("null_pct"))
                           .withColumns(extra), tables.null_profile, parts)
        write_quarantine(validated.withColumns(extra), tables.quarantine, parts, at)
        if all_landed is not None:
            take_out_failed(spark, tables, validated, all_landed, reference)
        version = merge_into_silver(spark, tables, without_recalled(spark, tables, validated), broadcast_keys)
        replace_keyed_rows(scores.withColumn("recorded_at", _clock(at)).withColumns(extra),
                           tables.batch_scores, parts)
        return {"batches": summary["batches"], "quarantined": summary["bad"] or 0,
                "silver_version": version}
    finally:
        validated.unpersist()
        landed.unpersist()


def pending_batches(spark: SparkSession, landed: DataFrame, tables: QualityTables,
                    replay_batches: list[str] | None = None) -> DataFrame:
    """All landed rows of batches to process, each row once.

    These are the batches whose landed rows differ in number from those last
    scored, so new batches and those that grew since, and the ones named in `replay_batches`.
    """
    recorded = read_current(spark, tables.batch_scores)
    if recorded is None:
        return landed
    scored = recorded.groupBy("batch_id").agg(F.sum("total_records").alias("landed_rows"))
    return landed_since(landed, scored, replay_batches)


def landed_since(landed: DataFrame, taken: DataFrame, also: list[str] | None = None) -> DataFrame:
    """All landed rows of the batches that `taken` does not list with their present number of rows.

    `taken` has batch_id and landed_rows, one row per batch. Batches named in `also` come too.
    """
    counts = landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_landed"))
    compared = join_small(counts, taken, on=["batch_id"], null_safe=True)
    named = F.coalesce(F.col("batch_id").isin(also or []), F.lit(False))
    todo = compared.where(~F.col("_landed").eqNullSafe(F.col("landed_rows")) | named).select("batch_id")
    return join_small(landed, todo, on=["batch_id"], how="left_semi", null_safe=True)


def run_silver_refresh(spark: SparkSession, landed: DataFrame, reference: DataFrame,
                       tables: QualityTables, at: datetime | None = None,
                       replay_batches: list[str] | None = None) -> dict:
    """Process every pending landing batch in one pass.

    Pending batches are new ones and those that grew since they were
    scored; `replay_batches` processes named batches again. The newest
    version per key wins whatever order batches arrive in, so all pending
    batches are validated and merged together instead of one at a time.
    A rerun with nothing pending writes nothing.
    """
    todo = pending_batches(spark, landed, tables, replay_batches)
    return silver_step(spark, todo, reference, tables, at, all_landed=landed)


def _scored_version(spark: SparkSession, tables: QualityTables) -> int | None:
    """The silver version from which the current scorecard was built."""
    table = read_current(spark, tables.scored_silver)
    return table.first()["silver_version"] if table is not None else None


def run_gold_bars(spark: SparkSession, tables: QualityTables, threshold: float = 3.0) -> None:
    """Score the current silver table into a new version of gold, partitioned by trade date."""
    version = current_version(spark, tables.silver)
    if version is None:
        raise ValueError(f"No silver table under {tables.silver}")
    silver = spark.read.schema(SILVER_SCHEMA).parquet(version_path(tables.silver, version))
    gold = gold_from_silver(silver, threshold)
    write_version(gold.hint("rebalance", "trade_date"), tables.gold, partition_by=["trade_date"])


def read_gold(spark: SparkSession, tables: QualityTables) -> DataFrame:
    schema = gold_from_silver(spark.createDataFrame([], SILVER_SCHEMA)).schema
    return read_current(spark, tables.gold, schema).select(*GOLD_COLUMNS)


def run_daily_quality(spark: SparkSession, landed: DataFrame, reference: DataFrame,
                      tables: QualityTables, at: datetime | None = None,
                      threshold: float = 3.0) -> dict:
    """One finite run: pending landed bars to silver, gold and the scorecard.

    Gold and the scorecard are rebuilt whenever the scorecard does not come from
    the current silver version, so they catch up after a failed run, and a
    rerun with no new input changes no table.
    """
    result = run_silver_refresh(spark, landed, reference, tables, at)
    result["rebuilt"] = follow_silver(spark, tables, threshold)
    return result


def follow_silver(spark: SparkSession, tables: QualityTables, threshold: float = 3.0) -> bool:
    """Rebuild gold and the scorecard unless they come from the current silver version."""
    version = current_version(spark, tables.silver)
    if version is None or _scored_version(spark, tables) == version:
        return False
    run_gold_bars(spark, tables, threshold)
    write_version(scorecard_from_gold(read_gold(spark, tables)), tables.scorecard)
    write_version(spark.range(1).select(F.lit(version).alias("silver_version")), tables.scored_silver)
    return True


def read_scorecard(spark: SparkSession, tables: QualityTables) -> DataFrame:
    return read_current(spark, tables.scorecard).select(*SCORECARD_COLUMNS)


def quarantine_landed(spark: SparkSession, landed: DataFrame, reference: DataFrame,
                      path: str, at: datetime | None = None) -> DataFrame:
    """Quarantine every landed bar whose verdict is not TRUE, partitioned by batch.

    Rewriting a batch replaces its partition. Returns the number of
    quarantined rows per batch (batches with none are absent).
    """
    validated = validate_bars(landed, reference).persist(StorageLevel.MEMORY_AND_DISK)
    counts = (validated.groupBy("batch_id")
              .agg(F.count_if(~F.col("is_valid_record").eqNullSafe(True)).alias("quarantined_records"))
              .where(F.col("quarantined_records") > 0)
              .persist())
    write_quarantine(validated, path, ["batch_id"], at)
    counts.count()
    validated.unpersist()
    return counts


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count and first and last quarantine time per batch and reason."""
    return (quarantine.groupBy("batch_id", "quarantine_reason")
            .agg(F.count(F.lit(1)).alias("quarantine_count"),
                 F.min("quarantine_timestamp").alias("first_seen"),
                 F.max("quarantine_timestamp").alias("last_seen")))


def run_gold_ticks(spark: SparkSession, bronze: DataFrame, gold_path: str,
                   threshold: float = 3.0, at: datetime | None = None) -> int:
    """Score every bronze tick against its symbol's history into a new version of the gold tick table."""
    return write_version(score_tick_prices(bronze, threshold, detected_at=_clock(at)), gold_path)
