"""Property checks of the shared column helpers against exact Python arithmetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketdq.functions import pct, strict_date


def half_up(n, d):
    return float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=200, max_size=200))
def test_pct_rounds_half_up(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs] + [(1, 32), (1, 160), (29, 20000), (1, 8), (0, 5), (7, 7)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", pct("n", "d").alias("p"))
    for r in df.collect():
        assert r.p == half_up(r.n, r.d), (r.n, r.d, r.p)
    assert spark.range(1).select(pct(F.lit(1), F.lit(0)).alias("p")).first().p is None


def python_strict_date(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    y, m, d = text[:4], text[5:7], text[8:]
    if not (y.isascii() and y.isdigit() and m.isascii() and m.isdigit() and d.isascii() and d.isdigit()):
        return None
    try:
        return date(int(y), int(m), int(d))
    except ValueError:
        return None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(
    st.dates(min_value=date(1, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d")),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(max_size=12)), min_size=300, max_size=300))
def test_strict_date(spark, texts):
    texts += ["2024-02-30", "2024-02-29", "2023-02-29", " 2024-01-05", "2024/01/05", "20240109",
              "01/08/2024", "", "2099-12-31", "0000-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_date("t").alias("d"))
    for r in df.collect():
        assert r.d == python_strict_date(r.t), (r.t, r.d)


def test_reports_ignore_session_zone(spark):
    from helpers import root, spark_rows
    from marketdq.plans import bars, ticks

    folder = root("sf0.01")
    utc = [spark_rows(bars.anomaly_rate_by_ticker(spark, folder)), spark_rows(ticks.tick_scorecard(spark, folder))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [spark_rows(bars.anomaly_rate_by_ticker(spark, folder)),
                 spark_rows(ticks.tick_scorecard(spark, folder))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
