"""Tick reports against DuckDB statements that decode the bodies independently."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, root
from marketdq.plans import ticks, ticks_sql


def decoded(spark, folder):
    return ticks.decoded_ticks(spark, folder).select(
        "seq_no", "enqueued_time", "symbol", "event_time", "price", "volume",
        "source_system", "corrupt_record")


def gold_without_clock(spark, folder):
    return ticks.gold_ticks(spark, folder).drop("anomaly_detected_ts")


CASES = [
    (decoded, ticks_sql.DECODED_TICKS_SQL),
    (ticks.decode_failures, ticks_sql.DECODE_FAILURES_SQL),
    (gold_without_clock, ticks_sql.GOLD_TICK_SCORES_SQL),
    (ticks.price_volume_anomalies, ticks_sql.PRICE_VOLUME_ANOMALIES_SQL),
    (ticks.iqr_price_anomalies, ticks_sql.IQR_PRICE_ANOMALIES_SQL),
    (ticks.rolling_price_stats, ticks_sql.ROLLING_PRICE_STATS_SQL),
    (ticks.tick_null_profile, ticks_sql.TICK_NULL_PROFILE_SQL),
    (ticks.tick_duplicate_rate, ticks_sql.TICK_DUPLICATE_RATE_SQL),
    (ticks.tick_anomaly_rate_by_symbol, ticks_sql.TICK_ANOMALY_RATE_SQL),
    (ticks.tick_scorecard, ticks_sql.TICK_SCORECARD_SQL),
    (ticks.tick_late_arrivals, ticks_sql.TICK_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = root(scale)
    assert_same(query(spark, folder), duck(folder), sql)
