"""Business rules, verdict, scores, dedup and outliers on small frames built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketdq.functions.rules import ALL_RULES
from marketdq.operators import metrics
from marketdq.operators.anomaly import iqr_flags
from marketdq.operators.dedup import latest_per_key
from marketdq.operators.lookup import flag_allowed, flag_known
from marketdq.operators.validate import apply_rules, quarantine_records, valid_records
from marketdq.plans.layers import gold_from_silver

BAR = ("ticker string, open_price double, close_price double, high_price double, "
       "low_price double, volume bigint, trade_date date, source_system string")
D = datetime(2024, 1, 15).date()
ALLOWED = ["ONE", "TWO"]


def bar(**changed):
    """A bar that passes every rule, but for the given fields."""
    return tuple(({"ticker": "ONE", "open_price": 2.0, "close_price": 3.0, "high_price": 4.0, "low_price": 1.0,
                   "volume": 5, "trade_date": D, "source_system": "feed"} | changed).values())


# Each rule just below, at and just above its limit, and without a value.
CASES = [
    ("rule_price_positive", {"open_price": -0.01}, False), ("rule_price_positive", {"close_price": 0.0}, False),
    ("rule_price_positive", {"open_price": 0.01}, True), ("rule_price_positive", {"close_price": None}, None),
    ("rule_volume_positive", {"volume": -1}, False), ("rule_volume_positive", {"volume": 0}, False),
    ("rule_volume_positive", {"volume": 1}, True), ("rule_volume_positive", {"volume": None}, None),
    ("rule_high_gte_low", {"high_price": 0.99}, False), ("rule_high_gte_low", {"high_price": 1.0}, True),
    ("rule_high_gte_low", {"low_price": None}, None), ("rule_no_null_ticker", {"ticker": None}, False),
    ("rule_no_null_date", {"trade_date": None}, False), ("is_valid_ticker", {"ticker": "one"}, False),
    ("is_valid_ticker", {"ticker": "TWO"}, True), ("is_valid_ticker", {"ticker": None}, None),
]


@pytest.fixture()
def judged(spark):
    rows = spark.createDataFrame([bar(**changed) for _, changed, _ in CASES], BAR)
    return apply_rules(flag_allowed(rows, ALLOWED))


def test_each_rule_at_its_limit(judged):
    for (rule, changed, want), row in zip(CASES, judged.collect()):
        assert row[rule] is want, changed
        assert row.is_valid_record is (False if changed == {"ticker": None} else want), changed


def test_scores_profile_and_reports(judged):
    assert metrics.dq_score(judged).first().dq_score == 25.0
    prof = {r.column_name: r.null_count for r in metrics.null_profile(
        judged, [], ["ticker", "open_price", "volume"], ["open_price"]).collect()}
    assert prof == {"ticker": 2, "open_price": 0, "volume": 1}
    violations = {r.rule_name: r.violation_count for r in metrics.rule_violations(judged).collect()}
    assert violations == {"Price Not Positive": 2, "Volume Not Positive": 2, "High < Low Price": 1,
                          "Null Ticker": 2, "Null Trade Date": 1}
    assert valid_records(judged).count() == 4 and quarantine_records(judged, ALL_RULES).count() == 12


def test_empty_input(spark):
    empty = apply_rules(flag_allowed(spark.createDataFrame([], BAR), ALLOWED))
    assert metrics.dq_score(empty).first().dq_score == 0.0
    assert {r.violation_count for r in metrics.rule_violations(empty).collect()} == {0}
    assert metrics.rule_violations(empty).count() == 5


def test_unknown_verdict_is_quarantined_not_violation(spark):
    rows = [bar(open_price=None), bar(open_price=None, volume=0)]
    v = apply_rules(flag_allowed(spark.createDataFrame(rows, BAR), ALLOWED)).collect()
    assert v[0].is_valid_record is None and v[1].is_valid_record is False
    df = apply_rules(flag_allowed(spark.createDataFrame(rows[:1], BAR), ALLOWED))
    q = quarantine_records(df, ALL_RULES).collect()
    assert len(q) == 1 and q[0].failed_rules == []
    assert metrics.rule_violations(df).where("violation_count > 0").count() == 0


def test_newest_version_wins_and_ties_go_to_larger_id(spark):
    rows = [("ONE", D, 7.0, datetime(2024, 1, 16, 10, 0), 1),
            ("ONE", D, 6.0, datetime(2024, 1, 16, 11, 0), 2),
            ("TWO", D, 20.0, datetime(2024, 1, 16, 10, 0), 7),
            ("TWO", D, 19.0, datetime(2024, 1, 16, 10, 0), 9),
            (None, None, 1.0, datetime(2024, 1, 16, 10, 0), 3),
            (None, None, 2.0, datetime(2024, 1, 16, 9, 0), 4)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, close_price double, "
                                     "ingestion_timestamp timestamp, record_id long")
    kept = {(r.ticker, r.close_price) for r in latest_per_key(
        df, ["ticker", "trade_date"], ["ingestion_timestamp", "record_id"]).collect()}
    assert kept == {("ONE", 6.0), ("TWO", 19.0), (None, 1.0)}


def test_spike_in_long_history_is_flagged(spark):
    days = [datetime(2024, 1, d).date() for d in range(1, 21)]
    rows = [bar(close_price=3.0 + i % 3, volume=50 + i, trade_date=d) for i, d in enumerate(days)]
    rows[-1] = bar(close_price=90.0, volume=69, trade_date=days[-1])
    rows.append(bar(ticker="TWO", trade_date=days[0]))
    gold = {(r.ticker, r.trade_date): r for r in gold_from_silver(spark.createDataFrame(rows, BAR)).collect()}
    assert gold[("ONE", days[-1])].is_price_anomaly is True
    assert gold[("ONE", days[0])].is_anomaly is False
    assert gold[("TWO", days[0])].z_close is None and gold[("TWO", days[0])].is_anomaly is False


def test_nine_ones_and_a_thousand(spark):
    rows = [("X", 1.0, 1.0, 1.0, 1.0, 10, datetime(2024, 1, d).date(), "feed") for d in range(1, 10)]
    rows.append(("X", 1.0, 1000.0, 1000.0, 1.0, 10, datetime(2024, 1, 10).date(), "feed"))
    gold = gold_from_silver(spark.createDataFrame(rows, BAR))
    top = gold.orderBy(F.desc("close_price")).first()
    assert top.z_close == pytest.approx(3.0) and top.is_price_anomaly is True


def test_quartile_fences(spark):
    closes = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 100.0]
    rows = [("T", c, datetime(2024, 1, i + 1).date()) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker string, close_price double, trade_date date")
    out = {r.close_price: r for r in iqr_flags(df, ["ticker"], {"close_price": "close"}).collect()}
    assert out[100.0].close_q1 == 11.5 and out[100.0].close_q3 == 14.5
    assert out[100.0].is_close_outlier is True and out[15.0].is_close_outlier is False


def test_reference_table_lookup_keeps_row_count(spark):
    bars = spark.createDataFrame([("AAPL",), ("aapl",), (" AAPL",), (None,), ("ZZZ",)], "ticker string")
    ref = spark.createDataFrame([("AAPL",), ("AAPL",), ("MSFT",)], "ticker string")
    got = [(r.ticker, r.is_known_ticker) for r in flag_known(bars, ref).collect()]
    assert sorted(got, key=str) == sorted([("AAPL", True), ("aapl", False), (" AAPL", False),
                                           (None, None), ("ZZZ", False)], key=str)


def test_sla_minutes_count_minute_boundaries(spark):
    rows = [("a", datetime(2024, 1, 2, 10, 0, 59)), ("a", datetime(2024, 1, 2, 10, 6, 0)),
            ("b", datetime(2024, 1, 2, 10, 0, 0)), ("b", datetime(2024, 1, 2, 10, 5, 59)),
            ("c", datetime(2024, 1, 2, 10, 3, 3))]
    df = spark.createDataFrame(rows, "batch_id string, ingestion_timestamp timestamp")
    got = {r.batch_id: (r.duration_minutes, r.sla_status, r.records_processed)
           for r in metrics.ingestion_spread(df, ["batch_id"]).collect()}
    assert got == {"a": (6, "FAIL", 2), "b": (5, "PASS", 2), "c": (0, "PASS", 1)}


def test_metric_equal_to_threshold_is_no_breach(spark):
    df = spark.createDataFrame([("s1", 85.0, 5.0, 10.0), ("s2", 84.99, 5.01, None), ("s3", None, None, 10.01)],
                               "source_system string, dq_score double, anomaly_rate_pct double, "
                               "quarantine_rate_pct double")
    rules = {"dq_score": ("below", 85.0), "anomaly_rate_pct": ("above", 5.0),
             "quarantine_rate_pct": ("above", 10.0)}
    got = {(r.source_system, r.metric) for r in metrics.threshold_alerts(df, ["source_system"], rules).collect()}
    assert got == {("s2", "dq_score"), ("s2", "anomaly_rate_pct"), ("s3", "quarantine_rate_pct")}
