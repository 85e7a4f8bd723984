"""Silver ticks: results, runs over new ticks only, and repeats after failures."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from helpers import assert_same, duck, root
from marketdq.plans import runs, silver_ticks, ticks_sql
from marketdq.plans.schemas import BRONZE_TICK_SCHEMA
from marketdq.plans.silver_ticks import TickTables, read_silver_ticks, read_tick_quarantine, run_silver_ticks

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_ticks_match_duckdb(spark, scale):
    folder = root(scale)
    assert_same(runs.silver_tick_refresh(spark, folder), duck(folder), ticks_sql.SILVER_TICKS_SQL)


@pytest.fixture
def tables():
    return TickTables(tempfile.mkdtemp(prefix="marketdq-ticks-"))


def add(spark, path, *ticks):
    """Made-up ticks: message id, symbol, minute, source and price; each accepted by the hub in order of its id."""
    rows = [(i, NOON + timedelta(seconds=i), symbol, minute and NOON + timedelta(minutes=minute), price, 10.0, source, None, NOON, "r", "raw")
            for i, symbol, minute, source, price in ticks]
    spark.createDataFrame(rows, BRONZE_TICK_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def stored(spark, tables):
    return (sorted((r.seq_no, r.price) for r in read_silver_ticks(spark, tables).collect()),
            sorted((r.seq_no, *r.failed_rules) for r in read_tick_quarantine(spark, tables).collect()))


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("AA",), ("AA",), ("BB",)], "ticker string")


def test_later_runs_take_only_new_ticks(spark, tables, known):
    bronze = f"{tables.root}/bronze"
    add(spark, bronze, (5, "AA", 1, "f", 1.0), (6, "aa", 1, "f", 1.0), (7, "AA", None, None, -1.0), (8, "BB", 1, None, 2.0))
    run_silver_ticks(spark, bronze, known, tables)
    bad = [(6, "is_known_symbol"), (7, "rule_has_event_time", "rule_price_positive")]
    assert stored(spark, tables) == ([(5, 1.0), (8, 2.0)], bad)
    before = files(tables.root)
    run_silver_ticks(spark, bronze, known, tables)
    assert files(tables.root) == before
    # A correction replaces, a bad one and one accepted earlier do not; another source is another tick.
    add(spark, bronze, (9, "AA", 1, "f", 1.5), (10, "BB", 1, None, 0.0), (3, "BB", 1, None, 9.0), (11, "AA", 1, None, 4.0))
    run_silver_ticks(spark, bronze, known, tables)
    assert stored(spark, tables) == ([(8, 2.0), (9, 1.5), (11, 4.0)], sorted([*bad, (10, "rule_price_positive")]))


@pytest.mark.parametrize("broken", ["quarantine", "silver", "fold"])
def test_failed_run_is_repeated_without_loss_or_copies(spark, tables, known, monkeypatch, broken):
    bronze = f"{tables.root}/bronze"
    batches = [[(1, "AA", 1, "f", 1.0), (2, "ZZ", 1, "f", 1.0)], [(3, "AA", 1, "f", 2.0), (4, None, 1, "f", 1.0)],
               [(5, "BB", 1, "f", 3.0)], [(6, "AA", 2, "f", 4.0)]]
    for batch in batches[:2]:
        add(spark, bronze, *batch)
        run_silver_ticks(spark, bronze, known, tables)

    def away(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        if broken == "quarantine":
            m.setattr(silver_ticks, "write_step", away)
        else:
            m.setattr(silver_ticks.KeyedTable, "put" if broken == "silver" else "fold", away)
        add(spark, bronze, *batches[2])
        with pytest.raises(Exception):
            run_silver_ticks(spark, bronze, known, tables)
    add(spark, bronze, *batches[3])
    run_silver_ticks(spark, bronze, known, tables)
    assert stored(spark, tables) == ([(3, 2.0), (5, 3.0), (6, 4.0)], [(2, "is_known_symbol"), (4, "is_known_symbol")])
