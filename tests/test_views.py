"""SQL over the registered layer views equals the DataFrame reports."""

from datetime import datetime, timezone

import pytest

from helpers import rows, spark_rows, root
from marketdq.plans import bars, jobs, views


@pytest.fixture(scope="module")
def registered(spark):
    folder = root("sf0.01")
    views.register_views(spark, views.quality_layers(
        spark, folder, quarantined_at=datetime(2024, 4, 1, tzinfo=timezone.utc)))
    return folder


@pytest.mark.parametrize("name,report", [
    ("dq_by_date_source", bars.dq_by_date_source),
    ("anomaly_rate_by_ticker", bars.anomaly_rate_by_ticker),
    ("rule_violations", bars.rule_violations),
    ("rolling_dq_trend", bars.rolling_dq_trend),
    ("sla_compliance", bars.sla_compliance),
])
def test_sql_report_equals_dataframe_report(spark, registered, name, report):
    sql_df = spark.sql(views.REPORT_SQL[name])
    df = report(spark, registered)
    assert sql_df.columns == df.columns
    assert spark_rows(sql_df) == spark_rows(df)


def test_quarantine_summary_sql(spark, registered):
    got = spark.sql(views.REPORT_SQL["quarantine_summary"])
    want = jobs.quarantine_summary(spark.table("silver_quarantine"))
    assert spark_rows(got) == spark_rows(want)


def test_layer_view_counts(spark):
    counts = {r.view_name: r.row_count for r in views.layer_views(spark, root("sf0.01")).collect()}
    assert counts["bronze_raw"] == counts["silver_validated"]
    assert counts["silver_quarantine"] + counts["silver_validated"] >= counts["bronze_raw"]
    assert counts["gold_anomaly_records"] == counts["silver_bars"]
