"""The quality layers under stable table names, and the seven reports in Spark SQL.

Analysts register the layers once per session and query them with SQL;
Catalyst plans the SQL exactly as it plans the DataFrame reports.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.functions.rules import ALL_RULES
from marketdq.operators.validate import quarantine_records
from marketdq.plans.layers import (
    gold_from_silver,
    landed_bars,
    scorecard_from_gold,
    silver_from_validated,
    validated_bars,
)
from marketdq.plans.ticks import decoded_ticks


def quality_layers(spark: SparkSession, root: str,
                   quarantined_at: datetime | None = None) -> dict[str, DataFrame]:
    """Lazy frames of every layer, built from the landed tables."""
    validated = validated_bars(spark, root)
    silver = silver_from_validated(validated)
    gold = gold_from_silver(silver)
    at = F.lit(quarantined_at or datetime.now(timezone.utc)).cast("timestamp")
    return {
        "bronze_raw": landed_bars(spark, root),
        "bronze_ticks": decoded_ticks(spark, root).drop("body", "decode_failure"),
        "silver_validated": validated,
        "silver_quarantine": quarantine_records(validated, ALL_RULES, quarantined_at=at),
        "silver_bars": silver,
        "gold_anomaly_records": gold,
        "gold_dq_scorecard": scorecard_from_gold(gold),
    }


def register_views(spark: SparkSession, layers: dict[str, DataFrame]) -> list[str]:
    """Register each layer as a temporary view under its name."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return list(layers)


# Quality reports in SQL, over the registered layer views.
REPORT_SQL = {
    "dq_by_date_source": """
SELECT report_date, source_system, sum(total_records) AS total_records,
  sum(anomaly_count) AS total_anomalies, sum(clean_count) AS total_clean,
  round(try_divide(100.0D * sum(clean_count), sum(total_records)), 2) AS overall_dq_score_pct
FROM gold_dq_scorecard GROUP BY report_date, source_system""",
    "anomaly_rate_by_ticker": """
SELECT ticker, count(*) AS total_records, count_if(is_anomaly) AS anomaly_count,
  round(100.0D * count_if(is_anomaly) / count(*), 2) AS anomaly_rate_pct
FROM gold_anomaly_records
WHERE CAST(trade_date AS TIMESTAMP) >= TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 30 DAYS
GROUP BY ticker""",
    "quarantine_summary": """
SELECT batch_id, quarantine_reason, count(*) AS quarantine_count,
  min(quarantine_timestamp) AS first_seen, max(quarantine_timestamp) AS last_seen
FROM silver_quarantine GROUP BY batch_id, quarantine_reason""",
    "rule_violations": """
SELECT stack(5,
  'Price Not Positive', count_if(NOT rule_price_positive),
  'Volume Not Positive', count_if(NOT rule_volume_positive),
  'High < Low Price', count_if(NOT rule_high_gte_low),
  'Null Ticker', count_if(NOT rule_no_null_ticker),
  'Null Trade Date', count_if(NOT rule_no_null_date)) AS (rule_name, violation_count)
FROM silver_validated""",
    "rolling_dq_trend": """
SELECT report_date, ticker, source_system, dq_score,
  avg(dq_score) OVER (PARTITION BY ticker ORDER BY report_date, source_system
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_dq_score
FROM gold_dq_scorecard""",
    "sla_compliance": """
SELECT batch_id, min(ingestion_timestamp) AS pipeline_start, max(ingestion_timestamp) AS pipeline_end,
  CAST((unix_seconds(date_trunc('MINUTE', max(ingestion_timestamp)))
        - unix_seconds(date_trunc('MINUTE', min(ingestion_timestamp)))) DIV 60 AS BIGINT) AS duration_minutes,
  count(*) AS records_processed,
  CASE WHEN (unix_seconds(date_trunc('MINUTE', max(ingestion_timestamp)))
             - unix_seconds(date_trunc('MINUTE', min(ingestion_timestamp)))) DIV 60 <= 5
       THEN 'PASS' ELSE 'FAIL' END AS sla_status
FROM bronze_raw GROUP BY batch_id""",
}


def layer_views(spark: SparkSession, root: str) -> DataFrame:
    """Register every layer under its name and return each view's row count, via SQL."""
    names = register_views(spark, quality_layers(spark, root))
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))
