"""Writing jobs: results, replay safety and idempotence."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import  root, spark_rows
from marketdq.plans import jobs
from marketdq.plans.layers import ticker_reference
from marketdq.plans.schemas import LANDED_BAR_SCHEMA
from marketdq.sinks.versioned import current_version

AT = datetime(2024, 4, 1, 12, 0, tzinfo=timezone.utc)


def fresh_tables():
    return jobs.QualityTables(tempfile.mkdtemp(prefix="marketdq-job-"))


def landed_rows(spark, *rows):
    """Made-up bars: record id, ticker, trade day, close and batch; the other fields are valid."""
    return spark.createDataFrame(
        [(i, ticker, close, close, close + 1, close - 1, 10, day, "feed", AT, batch)
         for i, ticker, day, close, batch in rows], LANDED_BAR_SCHEMA)


def stored(spark, tables):
    return [spark_rows(read(spark, tables)) for read in
            (jobs.read_silver, jobs.read_quarantine, jobs.read_gold, jobs.read_scorecard)]


BARS = [(1, "AA", "2024-03-01", 5.0, "b1"), (2, "AA", "2024-03-02", -5.0, "b1"), (3, "ZZ", "2024-03-01", 7.0, None),
        (4, "AA", "2024-03-01", 6.0, "b2")]


@pytest.fixture(scope="module")
def known(spark):
    return ticker_reference(spark, root("sf0.001")).limit(1).withColumn("ticker", F.lit("AA"))


@pytest.fixture(scope="module")
def clean_run(spark, known):
    tables = fresh_tables()
    jobs.run_daily_quality(spark, landed_rows(spark, *BARS), known, tables, AT)
    return stored(spark, tables)


@pytest.mark.parametrize("write, after", [
    ("overwrite_partitions", 0),    # the quarantine
    ("write_version", 0),           # silver
    ("replace_keyed_rows", 1),      # the batch scores
    ("write_version", 1),           # gold
    ("write_version", 2),           # the scorecard
])
def test_run_that_failed_at_a_write_is_made_up_for(spark, known, clean_run, monkeypatch, write, after):
    tables, landed = fresh_tables(), landed_rows(spark, *BARS)
    real, calls = getattr(jobs, write), []

    def failing(*args, **kwargs):
        calls.append(write)
        if len(calls) > after:
            raise OSError("storage is away")
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, write, failing)
    with pytest.raises(OSError):
        jobs.run_daily_quality(spark, landed, known, tables, AT)
    monkeypatch.setattr(jobs, write, real)
    jobs.run_daily_quality(spark, landed, known, tables, AT)
    assert stored(spark, tables) == clean_run


def test_rows_added_to_a_scored_batch_reach_silver(spark, known):
    tables = fresh_tables()
    jobs.run_daily_quality(spark, landed_rows(spark, *BARS), known, tables, AT)
    late = landed_rows(spark, *BARS, (5, "AA", "2024-03-05", 8.0, "b1"))
    assert jobs.run_daily_quality(spark, late, known, tables, AT)["batches"] == 1
    assert [r.record_id for r in jobs.read_silver(spark, tables).orderBy("record_id").collect()] == [4, 5]
    assert jobs.read_scorecard(spark, tables).count() == 2


def test_replay_clears_quarantine_of_rows_that_became_valid(spark, known):
    tables, landed = fresh_tables(), landed_rows(spark, *BARS, (6, "NEW", "2024-03-01", 3.0, "b3"))
    jobs.run_silver_refresh(spark, landed, known, tables, AT)
    assert {r.record_id for r in jobs.read_quarantine(spark, tables).collect()} == {2, 3, 6}
    learnt = known.unionByName(known.withColumn("ticker", F.lit("NEW")))
    jobs.run_silver_refresh(spark, landed, learnt, tables, AT, replay_batches=["b3"])
    assert {r.record_id for r in jobs.read_quarantine(spark, tables).collect()} == {2, 3}
    assert {r.record_id for r in jobs.read_silver(spark, tables).collect()} == {4, 6}


def test_pending_batch_named_for_replay_is_taken_once(spark, known):
    tables = fresh_tables()
    jobs.run_silver_refresh(spark, landed_rows(spark, BARS[0]), known, tables, AT)
    landed = landed_rows(spark, BARS[0], (7, "AA", "2024-03-07", -1.0, "b4"))
    jobs.run_silver_refresh(spark, landed, known, tables, AT, replay_batches=["b4"])
    assert jobs.read_quarantine(spark, tables).count() == 1


def test_merge_in_which_no_row_wins_writes_nothing(spark, known):
    tables = fresh_tables()
    jobs.run_silver_refresh(spark, landed_rows(spark, *BARS), known, tables, AT)
    result = jobs.silver_step(spark, landed_rows(spark, BARS[0], BARS[3]), known, tables, AT)
    assert result["silver_version"] == current_version(spark, tables.silver) == 1
