"""The writing jobs run end to end over the landed tables.

Each function takes a session and the folder holding the landed tables,
runs a job into a fresh folder under the session's checkpoint root, and
returns the table the job wrote, read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.operators.csv_parse import parse_bar_csv_lines
from marketdq.plans import audits, bar_history, corrections, jobs
from marketdq.plans.layers import gold_from_silver, landed_bars, ticker_reference
from marketdq.plans.schemas import BRONZE_TICK_SCHEMA
from marketdq.plans.silver_ticks import TickTables, read_silver_ticks, run_silver_ticks
from marketdq.plans.tick_bars import daily_bars, land_tick_bars
from marketdq.plans.ticks import decoded_ticks, messages
from marketdq.plans.vendor_csv import csv_bars_as_landed, csv_lines
from marketdq.session import work_folder
from marketdq.sinks.versioned import read_current
from marketdq.streaming.bronze import bronze_ticks

UPSERT_CUTOFF_BATCH = "run-20240301T0000"


def _tables(spark: SparkSession, purpose: str) -> jobs.QualityTables:
    return jobs.QualityTables(work_folder(spark, purpose))


def _bronze_ticks(spark: SparkSession, root: str, folder: str) -> str:
    """The bronze tick table written in batch from the hub messages."""
    bronze_ticks(messages(spark, root), run_id=folder.rsplit("-", 1)[-1]).write.parquet(f"{folder}/bronze")
    return f"{folder}/bronze"


def silver_bar_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver after one run over every landing batch."""
    tables = _tables(spark, "silver-refresh")
    jobs.run_silver_refresh(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    return jobs.read_silver(spark, tables)


def silver_upsert(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF_BATCH) -> DataFrame:
    """Silver built from batches before `cutoff`, then the later ones merged as one batch."""
    tables = _tables(spark, "silver-upsert")
    bars, ref = landed_bars(spark, root), ticker_reference(spark, root)
    jobs.run_silver_refresh(spark, bars.where(F.col("batch_id") < cutoff), ref, tables)
    jobs.silver_step(spark, bars.where(F.col("batch_id") >= cutoff), ref, tables)
    return jobs.read_silver(spark, tables)


def gold_bar_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Gold bars written partitioned by trade date from a fresh silver table."""
    tables = _tables(spark, "gold-bars")
    jobs.run_silver_refresh(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    jobs.run_gold_bars(spark, tables)
    return jobs.read_gold(spark, tables)


def daily_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard written by one finite run from landed bars."""
    tables = _tables(spark, "daily-run")
    jobs.run_daily_quality(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    return jobs.read_scorecard(spark, tables)


def quarantine_bars(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written for every landed bar whose verdict is not TRUE."""
    tables = _tables(spark, "quarantine")
    jobs.quarantine_landed(spark, landed_bars(spark, root), ticker_reference(spark, root),
                           tables.quarantine)
    return jobs.read_quarantine(spark, tables)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report 3 over the quarantine table written for all landed bars."""
    return jobs.quarantine_summary(quarantine_bars(spark, root))


def gold_tick_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Gold ticks scored from a bronze tick table written in batch, read back."""
    folder = work_folder(spark, "gold-ticks")
    bronze = _bronze_ticks(spark, root, folder)
    jobs.run_gold_ticks(spark, spark.read.schema(BRONZE_TICK_SCHEMA).parquet(bronze), f"{folder}/gold")
    return read_current(spark, f"{folder}/gold")


def csv_backfill_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver from landed bars with the bars of every vendor CSV drop merged in.

    CSV rows go through the same enforcement, rules and quarantine as landed
    bars, under one load batch; the newest version per key wins as always.
    """
    tables = _tables(spark, "csv-backfill")
    ref = ticker_reference(spark, root)
    jobs.run_silver_refresh(spark, landed_bars(spark, root), ref, tables)
    loaded_at = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    csv_rows = csv_bars_as_landed(parse_bar_csv_lines(csv_lines(spark, root)), "csv-backfill", loaded_at)
    jobs.silver_step(spark, csv_rows, ref, tables)
    return jobs.read_silver(spark, tables)


def _silver_ticks(spark: SparkSession, root: str, purpose: str) -> TickTables:
    folder = work_folder(spark, purpose)
    tables = TickTables(folder)
    run_silver_ticks(spark, _bronze_ticks(spark, root, folder), ticker_reference(spark, root), tables)
    return tables


def silver_tick_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every clean tick, after one run over the bronze tick table."""
    return read_silver_ticks(spark, _silver_ticks(spark, root, "silver-ticks"))


def tick_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars of all silver ticks, which are also landed as a batch for the silver bar job."""
    tables = _silver_ticks(spark, root, "tick-bars")
    land_tick_bars(spark, tables, f"{tables.root}/landed_bars")
    return daily_bars(read_silver_ticks(spark, tables))


def _bar_history(spark: SparkSession, root: str, purpose: str) -> bar_history.HistoryTables:
    tables = bar_history.HistoryTables(work_folder(spark, purpose))
    bar_history.run_bar_history(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    return tables


def silver_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every bar version that silver held after some batch, and the batch that replaced it."""
    return bar_history.read_history(spark, _bar_history(spark, root, "bar-history"))


def gold_bar_append(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flags of all bars as raised when their batch brought them into silver."""
    tables = _bar_history(spark, root, "gold-append")
    bar_history.run_gold_append(spark, tables)
    return bar_history.read_appended_gold(spark, tables)


def _refreshed(spark: SparkSession, root: str, purpose: str) -> jobs.QualityTables:
    """Silver and quarantine after one run over every landing batch."""
    tables = _tables(spark, purpose)
    jobs.run_silver_refresh(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    return tables


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined bars that passed once their ticker and date were written properly."""
    tables = _refreshed(spark, root, "recovery")
    corrections.recover_quarantined(spark, landed_bars(spark, root), ticker_reference(spark, root), tables)
    return corrections.read_recoveries(spark, tables)


def bar_recall(spark: SparkSession, root: str, source: str = "backup_feed", first_batch: str = "run-20240201T0000",
               last_batch: str = "run-20240229T1800") -> DataFrame:
    """The bars that a month's recall of one feed took out of silver, and what replaced them."""
    tables = _tables(spark, "recall")
    bars, ref = landed_bars(spark, root), ticker_reference(spark, root)
    jobs.run_daily_quality(spark, bars, ref, tables)
    return corrections.read_recalled(spark, tables, corrections.recall_bars(spark, bars, ref, tables, source, first_batch, last_batch))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where every landed row ended up, per landing batch, from the stored tables."""
    tables = _refreshed(spark, root, "reconciliation")
    return audits.reconcile_layers(landed_bars(spark, root), jobs.read_silver(spark, tables), jobs.read_quarantine(spark, tables))


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each ticker's daily bars, with the days for which only bad bars came."""
    tables = _refreshed(spark, root, "missing-bars")
    return audits.missing_bars(jobs.read_silver(spark, tables), jobs.read_quarantine(spark, tables))


def tick_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The last tick of each day beside the closes that the feeds landed."""
    return audits.reconcile_closes(decoded_ticks(spark, root), landed_bars(spark, root))


def anomaly_triage(spark: SparkSession, root: str) -> DataFrame:
    """Whether the day's ticks confirm each bar flagged for its price."""
    gold = gold_from_silver(jobs.read_silver(spark, _refreshed(spark, root, "triage")))
    return audits.triage_anomalies(gold, read_silver_ticks(spark, _silver_ticks(spark, root, "triage-ticks")))
