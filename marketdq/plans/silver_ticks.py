"""The silver table of ticks: judge each bronze tick, quarantine the bad ones, keep the newest version of the rest.

The job streams the bronze table, so each run takes only ticks that arrived since the last one. Each
micro-batch writes one step of silver and one of the quarantine under its own number. A run that
failed is repeated from the micro-batch that did not finish, and replaces what that one had written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketdq.functions.columns import finite_or_null
from marketdq.operators.lookup import flag_known
from marketdq.operators.validate import apply_rules, quarantine_records, valid_records
from marketdq.plans.schemas import BRONZE_TICK_SCHEMA, SILVER_TICK_SCHEMA, TICK_QUARANTINE_SCHEMA
from marketdq.sinks.steps import KeyedTable, read_steps, write_step

KNOWN_SYMBOL = "is_known_symbol"
TICK_KEY = ("symbol", "event_time", "source_system")
# The message the hub accepted last wins; a tie goes to the larger message id.
TICK_ORDER = ("enqueued_time", "seq_no")


def tick_rules() -> dict[str, Column]:
    """What makes a tick clean. Every rule is TRUE or FALSE, so each tick is either clean or not."""
    positive = lambda c: F.coalesce(finite_or_null(c) > 0, F.lit(False))
    return {
        KNOWN_SYMBOL: F.coalesce(F.col(KNOWN_SYMBOL), F.lit(False)),
        "rule_has_event_time": F.col("event_time").isNotNull(),
        "rule_price_positive": positive("price"),
        "rule_volume_positive": positive("volume"),
    }


def judge_ticks(ticks: DataFrame, reference: DataFrame) -> DataFrame:
    """Add the rule columns and the verdict to decoded ticks. Symbols match listed tickers exactly."""
    flagged = flag_known(ticks, reference, key="symbol", ref_key="ticker", out_col=KNOWN_SYMBOL)
    return apply_rules(flagged, tick_rules())


@dataclass(frozen=True)
class TickTables:
    """Folders of the silver ticks and of the quarantined ones."""
    root: str

    @property
    def silver(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/silver_ticks", SILVER_TICK_SCHEMA, TICK_KEY, TICK_ORDER)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/tick_quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/silver_ticks"


def write_silver_ticks(ticks: DataFrame, reference: DataFrame, tables: TickTables, step: int,
                       at: datetime | None = None) -> None:
    """Judge one set of bronze ticks and write its step of the quarantine and of silver."""
    judged = judge_ticks(ticks, reference).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clock = F.lit(at).cast("timestamp") if at else None
        bad = quarantine_records(judged, list(tick_rules()), quarantined_at=clock)
        write_step(bad.select(*TICK_QUARANTINE_SCHEMA.fieldNames()), tables.quarantine, step)
        tables.silver.put(valid_records(judged), step)
    finally:
        judged.unpersist()


def start_silver_ticks(spark: SparkSession, bronze_path: str, reference: DataFrame, tables: TickTables,
                       max_files_per_trigger: int = 1000, processing_time: str | None = "5 minutes",
                       available_now: bool = False) -> StreamingQuery:
    """Follow the bronze tick table; with `available_now`, take in what is new and stop."""
    bronze = (spark.readStream.schema(BRONZE_TICK_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(bronze_path))

    def step(batch: DataFrame, epoch: int) -> None:
        write_silver_ticks(batch, reference, tables, epoch + 1)
        tables.silver.fold(spark)

    writer = bronze.writeStream.foreachBatch(step).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_silver_ticks(spark: SparkSession, bronze_path: str, reference: DataFrame, tables: TickTables) -> None:
    """Take in the bronze ticks that arrived since the last run. Without new ticks no table changes."""
    start_silver_ticks(spark, bronze_path, reference, tables, available_now=True).awaitTermination()


def read_silver_ticks(spark: SparkSession, tables: TickTables) -> DataFrame:
    return tables.silver.read(spark)


def read_tick_quarantine(spark: SparkSession, tables: TickTables) -> DataFrame:
    return read_steps(spark, tables.quarantine, TICK_QUARANTINE_SCHEMA)
