"""The skew-safe paths give exact results when groups span many tasks."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, root
from marketdq.operators import grouped
from marketdq.plans import ticks, ticks_sql


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rolling_with_tiny_buckets(spark, many_partitions):
    folder = root("sf0.01")
    df = ticks.rolling_price_stats(spark, folder, bucket_rows=5)
    assert_same(df, duck(folder), ticks_sql.ROLLING_PRICE_STATS_SQL)


def test_exact_quartiles_across_many_tasks(spark, many_partitions):
    folder = root("sf0.01")
    assert_same(ticks.iqr_price_anomalies(spark, folder), duck(folder),
                ticks_sql.IQR_PRICE_ANOMALIES_SQL)


def test_one_key_holding_most_rows(spark, many_partitions):
    # Made-up prices: one key holds 90% of rows, with many repeated values.
    rows = [("hot", float(i % 50), i) for i in range(900)] + \
           [("cold", float(i), 1000 + i) for i in range(100)] + [(None, 5.0, 5000), (None, 7.0, 5001)]
    df = spark.createDataFrame(rows, "k string, v double, id long")
    got = {r["k"]: (r["q1"], r["q3"]) for r in grouped.exact_quartiles(df, ["k"], "v", "id").collect()}
    for key, vals in (("hot", sorted(float(i % 50) for i in range(900))),
                      ("cold", [float(i) for i in range(100)]), (None, [5.0, 7.0])):
        for p, q in zip((0.25, 0.75), got[key]):
            pos = p * (len(vals) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert q == pytest.approx(want)


def test_approx_quartiles_within_rank_bound(spark):
    folder = root("sf0.01")
    df = ticks.iqr_price_anomalies_approx(spark, folder)
    con = duck(folder)
    exact = con.execute(f"WITH {ticks_sql.DECODED_CTE} SELECT symbol, list(price ORDER BY price) "
                        "FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY symbol").fetchall()
    prices = {s: v for s, v in exact}
    per_key = df.select("symbol", "price_q1", "price_q3").distinct().collect()
    assert len({r["symbol"] for r in per_key}) == len(per_key)
    for r in per_key:
        vals = prices.get(r["symbol"])
        if not vals:
            assert r["price_q1"] is None and r["price_q3"] is None
            continue
        n = len(vals)
        for p, q in ((0.25, r["price_q1"]), (0.75, r["price_q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n
    flags = df.where(F.col("price").isNotNull() & ~F.isnan("price") & F.col("price_q1").isNotNull())
    wrong = flags.where(
        F.col("is_iqr_anomaly") != ((F.col("price") < F.col("price_q1") - 1.5 * (F.col("price_q3") - F.col("price_q1")))
                                    | (F.col("price") > F.col("price_q3") + 1.5 * (F.col("price_q3") - F.col("price_q1")))))
    assert wrong.count() == 0


def test_approx_distinct_within_two_percent(spark):
    folder = root("sf0.01")
    exact = {r["source_system"]: r["distinct_keys"] for r in ticks.tick_duplicate_rate(spark, folder).collect()}
    for r in ticks.tick_duplicate_rate_approx(spark, folder).collect():
        d = exact[r["source_system"]]
        assert abs(r["distinct_keys"] - d) <= 0.02 * d
        assert r["duplicate_records"] == max(0, r["total_records"] - r["distinct_keys"])
