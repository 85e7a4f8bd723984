"""Bar versions and flags as first raised: results, runs over new batches only, repeats after failures."""

import os
import statistics
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import  root, spark_rows
from marketdq.operators.validate import validate_bars
from marketdq.plans import bar_history, runs
from marketdq.plans.bar_history import HistoryTables, read_appended_gold, read_history, run_bar_history, run_gold_append, silver_after
from marketdq.plans.layers import landed_bars, silver_bars, silver_from_validated, ticker_reference
from marketdq.plans.schemas import LANDED_BAR_SCHEMA
from marketdq.sinks.steps import step_path

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture
def tables():
    return HistoryTables(tempfile.mkdtemp(prefix="marketdq-history-"))


def test_silver_can_be_read_as_of_a_batch(spark, tables):
    folder = root("sf0.01")
    bars, ref = landed_bars(spark, folder), ticker_reference(spark, folder)
    run_bar_history(spark, bars, ref, tables)
    history = read_history(spark, tables)
    assert spark_rows(silver_after(history, "~")) == spark_rows(silver_bars(spark, folder))
    then = silver_from_validated(validate_bars(bars.where("batch_id <= 'run-20240215T1200'"), ref))
    assert spark_rows(silver_after(history, "run-20240215T1200")) == spark_rows(then)


def landed(spark, *rows):
    """Made-up bars of one ticker: record id, day, close, hour of landing and batch."""
    return spark.createDataFrame([(i, "AA", close, close, close + 1, close - 1, 10, f"2024-02-{day:02}", "feed", START + timedelta(hours=hour), batch)
                                  for i, day, close, hour, batch in rows], LANDED_BAR_SCHEMA)


B1 = [(1, 1, 5.0, 0, "b1"), (2, 2, 5.0, 0, "b1"), (2, 2, 5.0, 0, "b1"), (3, 3, -1.0, 0, "b1"), (4, 1, 4.0, -1, "b1")]
B2 = [(5, 1, 8.0, 2, "b2"), (6, 2, 9.0, -5, "b2"), (7, 3, 6.5, 2, "b2")]
B3 = [(8, 1, 8.5, 1, "b3"), (9, 4, 2.5, 3, "b3"), (10, 2, 7.25, 3, "b3")]


def known(spark):
    return spark.createDataFrame([("AA",)], "ticker string")


def test_flags_keep_the_statistics_of_their_batch(spark, tables):
    alive = {1: [5.0, 5.0], 2: [5.0, 5.0], 5: [8.0, 5.0, 6.5], 7: [8.0, 5.0, 6.5], 9: [8.0, 7.25, 6.5, 2.5], 10: [8.0, 7.25, 6.5, 2.5]}
    for n, batches in enumerate((B1, B1 + B2, B1 + B2 + B3), 1):
        assert run_bar_history(spark, landed(spark, *batches), known(spark), tables) == n
        assert run_gold_append(spark, tables) == n
        assert run_bar_history(spark, landed(spark, *batches), known(spark), tables) is None
        assert run_gold_append(spark, tables) is None
    found = {r.record_id: r for r in read_appended_gold(spark, tables).collect()}
    assert found.keys() == alive.keys() and read_appended_gold(spark, tables).count() == len(alive)
    for i, values in alive.items():
        assert found[i].mean_close == pytest.approx(statistics.fmean(values))
        assert found[i].std_close == pytest.approx(statistics.pstdev(values))
    assert found[1].std_close == 0 and found[1].z_close is None
    replaced = {r.record_id: (r.version_no, r.replaced_by_batch) for r in read_history(spark, tables).collect()}
    assert replaced == {1: (1, "b2"), 2: (1, "b3"), 5: (2, None), 7: (1, None), 9: (1, None), 10: (2, None)}


@pytest.mark.parametrize("fail_at", [1, 2, 3])
def test_failed_runs_are_repeated_without_loss_or_copies(spark, tables, monkeypatch, fail_at):
    run_bar_history(spark, landed(spark, *B1), known(spark), tables)
    run_gold_append(spark, tables)
    real, calls = bar_history.write_step, []

    def failing(df, *args, **kwargs):
        calls.append(args)
        if len(calls) == fail_at:
            real(df.limit(1), *args, **kwargs)  # what a job that dies half-way leaves behind
            os.remove(f"{step_path(*args[:2])}/_SUCCESS")
            raise OSError("storage is away")
        return real(df, *args, **kwargs)

    def run(batches):
        run_bar_history(spark, landed(spark, *batches), known(spark), tables)
        run_gold_append(spark, tables)

    with monkeypatch.context() as m:
        m.setattr(bar_history, "write_step", failing)
        with pytest.raises(OSError):
            run(B1 + B2)
    run(B1 + B2 + B3)
    run(B1 + B2 + B3)
    assert sorted(r.record_id for r in read_appended_gold(spark, tables).collect()) == [1, 2, 5, 7, 9, 10]
    assert read_history(spark, tables).where(F.col("replaced_by_batch").isNull()).count() == 4
