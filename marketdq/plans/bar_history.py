"""Every bar version that silver ever held, and outlier flags as they were first raised.

Each run takes the landing batches that are new or have grown, and appends one step to each table. A
step of the batch list is written last and makes the run count; a run that failed before it is
repeated under the same number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdq.operators.anomaly import flag, zscore
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.sizing import join_small, materialize
from marketdq.operators.validate import valid_records, validate_bars
from marketdq.plans.jobs import landed_since
from marketdq.plans.layers import GOLD_COLUMNS, SILVER_COLUMNS, SILVER_KEY, SILVER_ORDER
from marketdq.plans.schemas import SILVER_SCHEMA
from marketdq.sinks.steps import complete_steps, read_steps, write_step

VERSION_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("step", T.IntegerType())])
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("landed_rows", T.LongType())])
HISTORY_COLUMNS = ("record_id", "ticker", "trade_date", "version_no", "open_price", "close_price", "high_price", "low_price",
                   "volume", "source_system", "ingestion_timestamp", "batch_id", "replaced_by_batch")
APPENDED_COLUMNS = ("record_id", "batch_id", *GOLD_COLUMNS)
# Batches take effect run by run, and within a run in the order of their ids.
TAKEN = ["step", "batch_id"]


@dataclass(frozen=True)
class HistoryTables:
    """Folders of the bar versions, the batches taken and the appended gold bars."""
    root: str

    @property
    def versions(self) -> str:
        return f"{self.root}/bar_versions"

    @property
    def batches(self) -> str:
        return f"{self.root}/taken_batches"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold_appended"


def _stored_versions(spark: SparkSession, tables: HistoryTables, after: int = 0) -> DataFrame:
    """Versions of the runs that finished."""
    return read_steps(spark, tables.versions, VERSION_SCHEMA, numbers=complete_steps(spark, tables.batches, after))


def held_rows(versions: DataFrame) -> DataFrame:
    """The versions that silver holds: the last one taken of each ticker and day."""
    return latest_per_key(versions, SILVER_KEY, TAKEN)


def entering_versions(valid: DataFrame, held: DataFrame, step: int) -> DataFrame:
    """The valid rows that are in silver after their own batch, with `held` as silver before.

    Of each batch only the newest row of a key can enter, and only if it is newer than all before it.
    """
    newest = latest_per_key(valid, [*SILVER_KEY, "batch_id"], SILVER_ORDER).select(*SILVER_COLUMNS, F.lit(step).alias("step"))
    few = newest.select(*SILVER_KEY).distinct()
    known = join_small(held, few, on=SILVER_KEY, how="left_semi", cut=False).select(*VERSION_SCHEMA.fieldNames())
    before = Window.partitionBy(*SILVER_KEY).orderBy(*TAKEN).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(*SILVER_ORDER)).over(before)
    return (newest.unionByName(known).withColumn("_best", best)
            .where((F.col("step") == step) & (F.col("_best").isNull() | (F.struct(*SILVER_ORDER) > F.col("_best"))))
            .select(*VERSION_SCHEMA.fieldNames()))


def run_bar_history(spark: SparkSession, landed: DataFrame, reference: DataFrame, tables: HistoryTables) -> int | None:
    """Add the versions that new batches brought into silver. Returns the step, None without new batches."""
    done = complete_steps(spark, tables.batches)
    taken = read_steps(spark, tables.batches, BATCH_SCHEMA).groupBy("batch_id").agg(F.max("landed_rows").alias("landed_rows"))
    todo = materialize(landed_since(landed, taken))
    counts = materialize(todo.groupBy("batch_id").agg(F.count("*").alias("landed_rows")))
    if counts.isEmpty():
        return None
    step = done[-1] + 1 if done else 1
    held = held_rows(_stored_versions(spark, tables))
    write_step(entering_versions(valid_records(validate_bars(todo, reference)), held, step), tables.versions, step)
    return write_step(counts, tables.batches, step)


def read_history(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Each version with its number within its ticker and day, and the batch that replaced it."""
    order = Window.partitionBy(*SILVER_KEY).orderBy(*TAKEN)
    return (_stored_versions(spark, tables)
            .withColumns({"version_no": F.row_number().over(order), "replaced_by_batch": F.lead("batch_id").over(order)})
            .select(*HISTORY_COLUMNS))


def silver_after(history: DataFrame, batch_id: str) -> DataFrame:
    """Silver as it stood after a batch."""
    replaced = F.col("replaced_by_batch")
    return history.where((F.col("batch_id") <= batch_id) & (replaced.isNull() | (replaced > batch_id))).select(*SILVER_COLUMNS)


def _running(measure: str, at: Window, ticker: Window) -> tuple[Column, Column]:
    """Mean and population deviation of what silver holds for the ticker after the row's batch.

    Versions count from their batch on and are taken off again when replaced, so running sums
    give all batches' statistics in one pass. Values are taken from the ticker's average to keep the sums
    exact; a sum of hashes tells whether all values are equal, for which the deviation is exactly 0.
    """
    x = F.col(measure).cast("double")
    off = F.avg(x).over(ticker)
    code = F.xxhash64(x).cast("decimal(38,0)")
    total = lambda c: F.sum(F.col("sign") * c).over(at)
    n, shift = total(F.lit(1)), total(x - off)
    spread = F.greatest(total((x - off) * (x - off)) / n - (shift / n) * (shift / n), F.lit(0.0))
    equal = total(code) == n * code
    return F.when(equal, x).otherwise(off + shift / n), F.when(equal, F.lit(0.0)).otherwise(F.sqrt(spread))


def scored_on_arrival(new: DataFrame, held: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each new version against its ticker's silver rows as they stood right after its batch.

    `held` is silver before the new versions.
    """
    tickers = new.select("ticker").distinct()
    known = join_small(held, tickers, on=["ticker"], how="left_semi", cut=False).withColumn("step", F.lit(0))
    versions = known.select(*VERSION_SCHEMA.fieldNames()).unionByName(new)
    order = Window.partitionBy(*SILVER_KEY).orderBy(*TAKEN)
    versions = versions.withColumn("_until", F.lead(F.struct(*TAKEN)).over(order))
    gone = versions.where(F.col("_until").isNotNull()).withColumns({c: F.col(f"_until.{c}") for c in TAKEN})
    events = versions.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))
    ticker = Window.partitionBy("ticker")
    at = ticker.orderBy(*TAKEN)
    mean_close, std_close = _running("close_price", at, ticker)
    mean_volume, std_volume = _running("volume", at, ticker)
    price, volume = F.col("is_price_anomaly"), F.col("is_volume_anomaly")
    return (events.withColumns({"mean_close": mean_close, "std_close": std_close, "mean_volume": mean_volume, "std_volume": std_volume})
            .where((F.col("sign") == 1) & (F.col("step") > 0))
            .withColumns({"z_close": zscore(F.col("close_price"), F.col("mean_close"), F.col("std_close")),
                          "z_volume": zscore(F.col("volume").cast("double"), F.col("mean_volume"), F.col("std_volume"))})
            .withColumns({"is_price_anomaly": flag(F.col("z_close"), threshold), "is_volume_anomaly": flag(F.col("z_volume"), threshold)})
            .withColumn("is_anomaly", price | volume).select(*APPENDED_COLUMNS))


def run_gold_append(spark: SparkSession, tables: HistoryTables, threshold: float = 3.0) -> int | None:
    """Score the bar versions added since the last run and append them, partitioned by trade date.

    Returns the step written, None if there was nothing to score. What was appended before never changes.
    """
    scored = (complete_steps(spark, tables.gold) or [0])[-1]
    todo = complete_steps(spark, tables.batches, after=scored)
    if not todo:
        return None
    before = [n for n in complete_steps(spark, tables.batches) if n <= scored]
    held = held_rows(read_steps(spark, tables.versions, VERSION_SCHEMA, numbers=before))
    out = scored_on_arrival(_stored_versions(spark, tables, after=scored), held, threshold)
    return write_step(out.hint("rebalance", "trade_date"), tables.gold, todo[-1], partition_by=["trade_date"])


def read_appended_gold(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    double, boolean = T.DoubleType(), T.BooleanType()
    kinds = {f.name: f.dataType for f in SILVER_SCHEMA.fields}
    fields = [T.StructField(c, kinds.get(c, boolean if c.startswith("is_") else double)) for c in APPENDED_COLUMNS]
    return read_steps(spark, tables.gold, T.StructType(fields))
