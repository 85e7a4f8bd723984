"""Audits, corrections and tick bars against DuckDB, and what repeating them does."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, root, spark_rows
from marketdq.plans import audits_sql, jobs, runs, ticks_sql
from marketdq.plans.audits import missing_bars, reconcile_layers
from marketdq.plans.corrections import read_recalled, read_recoveries, recall_bars, recover_quarantined
from marketdq.plans.layers import gold_from_silver, landed_bars, scorecard_from_gold, ticker_reference
from marketdq.plans.schemas import LANDED_BAR_SCHEMA
from marketdq.plans.tick_bars import land_tick_bars, read_tick_bars

AT = datetime(2024, 4, 1, 12, 0, tzinfo=timezone.utc)
RECALL = ("backup_feed", "run-20240201T0000", "run-20240229T1800")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (runs.layer_reconciliation, audits_sql.LAYER_RECONCILIATION_SQL),
    (runs.missing_bars, audits_sql.MISSING_BARS_SQL),
    (runs.tick_bar_reconciliation, audits_sql.CLOSE_RECONCILIATION_SQL),
    (runs.anomaly_triage, audits_sql.ANOMALY_TRIAGE_SQL),
    (runs.quarantine_recovery, audits_sql.RECOVERY_SQL),
    (runs.bar_recall, audits_sql.recall_sql(*RECALL)),
    (runs.tick_daily_bars, ticks_sql.TICK_BARS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, scale, query, sql):
    assert_same(query(spark, root(scale)), duck(root(scale)), sql)


@pytest.fixture
def tables():
    return jobs.QualityTables(tempfile.mkdtemp(prefix="marketdq-audit-"))


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("AA",), ("BB",)], "ticker string")


def landed(spark, *rows):
    """Made-up bars: record id, ticker, day as text, close, batch and source; later ids land later."""
    return spark.createDataFrame([(i, ticker, close, close, close + 1, close - 1, 10, day, source, AT + timedelta(minutes=i), batch)
                                  for i, ticker, day, close, batch, source in rows], LANDED_BAR_SCHEMA)


def in_silver(spark, tables):
    return {r.record_id for r in jobs.read_silver(spark, tables).collect()}


BARS = [(1, "AA", "2024-03-01", 5.0, "b1", "f"), (2, " aa ", "2024/03/01", 6.0, "b1", "f"), (3, "BB", "01/03/2024", 6.0, "b1", "f"),
        (4, "BB", "20240305", 6.0, "b2", "g"), (5, "BB", "2024-03-05", 7.0, "b2", "f"), (6, "AA", "2024-03-04", 8.0, "b2", "f"),
        (7, "AA", "20240304", 9.0, "b2", "g"), (8, "bb", "20240301", -1.0, "b2", "f")]


def test_recovery_happens_once_and_outlives_replays(spark, tables, known):
    bars = landed(spark, *BARS)
    jobs.run_silver_refresh(spark, bars, known, tables, AT)
    assert in_silver(spark, tables) == {1, 5, 6}
    assert recover_quarantined(spark, bars, known, tables, AT) == 3
    assert {(r.record_id, r.in_silver) for r in read_recoveries(spark, tables).collect()} == {(2, True), (4, False), (7, True)}
    assert in_silver(spark, tables) == {2, 5, 7}
    before = jobs.current_version(spark, tables.silver)
    assert recover_quarantined(spark, bars, known, tables, AT) == 0
    jobs.run_silver_refresh(spark, bars, known, tables, AT, replay_batches=["b1", "b2"])
    assert jobs.current_version(spark, tables.silver) == before and in_silver(spark, tables) == {2, 5, 7}
    assert {r.record_id for r in jobs.read_quarantine(spark, tables).collect()} == {2, 3, 4, 7, 8}
    # A recalled bar makes room for the best other one, repaired ones included.
    recall_bars(spark, bars, known, tables, "g", "b2", "b2")
    assert in_silver(spark, tables) == {2, 5, 6}


def test_recall_lasts_and_can_be_repeated(spark, tables):
    folder = root("sf0.01")
    bars, ref = landed_bars(spark, folder), ticker_reference(spark, folder)
    jobs.run_daily_quality(spark, bars, ref, tables, AT)
    number = recall_bars(spark, bars, ref, tables, *RECALL)
    found = spark_rows(read_recalled(spark, tables, number))
    versions = [jobs.current_version(spark, t) for t in (tables.silver, tables.gold, tables.scorecard)]
    card = spark_rows(scorecard_from_gold(gold_from_silver(jobs.read_silver(spark, tables))))
    assert spark_rows(jobs.read_scorecard(spark, tables)) == card
    assert recall_bars(spark, bars, ref, tables, *RECALL) == number
    replay = [r.batch_id for r in bars.where("batch_id between 'run-20240210' and 'run-20240212'").select("batch_id").distinct().collect()]
    jobs.run_silver_refresh(spark, bars, ref, tables, AT, replay_batches=replay)
    assert [jobs.current_version(spark, t) for t in (tables.silver, tables.gold, tables.scorecard)] == versions
    assert spark_rows(read_recalled(spark, tables, number)) == found and found


def test_replay_takes_bars_out_of_silver(spark, tables, known):
    rows = [(1, "AA", "2024-03-01", 5.0, "b1", "f"), (2, "AA", "2024-03-01", 6.0, "b2", "f"), (3, "BB", "2024-03-01", 7.0, "b2", "f")]
    jobs.run_daily_quality(spark, landed(spark, *rows), known, tables, AT)
    assert in_silver(spark, tables) == {2, 3}
    # BB leaves the reference, and the second batch is delivered again with a bad price for AA.
    again = landed(spark, rows[0], (2, "AA", "2024-03-01", -6.0, "b2", "f"), rows[2])
    jobs.run_silver_refresh(spark, again, known.where("ticker = 'AA'"), tables, AT, replay_batches=["b2"])
    assert in_silver(spark, tables) == {1}
    assert {r.record_id for r in jobs.read_quarantine(spark, tables).collect()} == {2, 3}


def test_empty_silver_is_scored_once(spark, tables, known):
    bad = landed(spark, (1, "AA", "2024-03-01", -5.0, "b1", "f"))
    assert jobs.run_daily_quality(spark, bad, known, tables, AT)["rebuilt"]
    assert not jobs.run_daily_quality(spark, bad, known, tables, AT)["rebuilt"]
    assert jobs.current_version(spark, tables.scorecard) == 1 and jobs.read_scorecard(spark, tables).count() == 0


def test_lost_rows_are_counted(spark, tables, known):
    rows = [(1, "AA", "2024-03-01", 5.0, "b1", "f"), (1, "AA", "2024-03-01", 5.0, "b1", "f"), (2, "AA", "2024-03-02", 5.0, "b2", "f"),
            (3, "AA", "2024-02-01", -5.0, "b1", "f"), (0, "AA", "2024-03-01", 5.0, "b3", "f")]
    jobs.run_silver_refresh(spark, landed(spark, *rows[:2], rows[3]), known, tables, AT)
    found = reconcile_layers(landed(spark, *rows), jobs.read_silver(spark, tables), jobs.read_quarantine(spark, tables))
    assert {tuple(r) for r in found.collect()} == {("b1", 3, 1, 1, 1, 0, 0), ("b2", 1, 0, 0, 0, 0, 1), ("b3", 1, 0, 0, 0, 1, 0)}


def test_gaps_of_made_up_series(spark, tables, known):
    days = {"AA": [1, 2, 3, 6, 7], "BB": [1, 4, 7]}
    rows = [(100 * day + len(t), t, f"2024-03-{day:02}", 5.0, "b", t) for t in days for day in days[t]]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)] + [(50, "BB", "2024-03-03", -1.0, "b", "f"), (51, "BB", "2024-03-09", -1.0, "b", "f")]
    jobs.run_silver_refresh(spark, landed(spark, *rows), known, tables, AT)
    found = missing_bars(jobs.read_silver(spark, tables), jobs.read_quarantine(spark, tables))
    got = {(r.ticker, r.gap_start.day, r.gap_end.day, r.missing_days, r.quarantined_days) for r in found.collect()}
    assert got == {("AA", 4, 4, 1, 0), ("BB", 2, 3, 2, 1), ("BB", 6, 6, 1, 0)}


def test_tick_bars_are_accepted_by_silver(spark, tables):
    folder = root("sf0.01")
    ticks = runs._silver_ticks(spark, folder, "test")
    landing = f"{tables.root}/landing"
    assert land_tick_bars(spark, ticks, landing, AT) == 1 and land_tick_bars(spark, ticks, landing, AT) is None
    bars = read_tick_bars(spark, landing)
    assert bars.select("record_id").distinct().count() == bars.count() > 0
    jobs.run_silver_refresh(spark, landed_bars(spark, folder).unionByName(bars), ticker_reference(spark, folder), tables, AT)
    assert jobs.read_silver(spark, tables).where(F.col("batch_id").startswith("ticks-")).count() > 0
