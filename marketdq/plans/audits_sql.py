"""DuckDB statements that state what the audits and corrections return, over the landed tables."""

from __future__ import annotations

from marketdq.plans.bars_sql import GOLD_CTE, SILVER_CTE, VALIDATED_CTE
from marketdq.plans.ticks_sql import DECODED_CTE, SILVER_TICKS_CTE

LAYER_RECONCILIATION_SQL = f"""WITH {SILVER_CTE},
records AS (SELECT DISTINCT record_id, batch_id, is_valid_record FROM validated),
per_batch AS (
  SELECT batch_id, count(*) AS records, count_if(is_valid_record IS NOT TRUE) AS quarantined,
         count_if(is_valid_record AND record_id IN (SELECT record_id FROM silver)) AS held
  FROM records GROUP BY batch_id)
SELECT batch_id, count(*) AS landed_rows, count(*) - any_value(records) AS replayed_rows,
       any_value(quarantined) AS quarantined_records, any_value(held) AS silver_records,
       any_value(records - quarantined - held) AS superseded_records, CAST(0 AS BIGINT) AS lost_records
FROM bar_landing JOIN per_batch USING (batch_id) GROUP BY batch_id"""

MISSING_BARS_SQL = f"""WITH {SILVER_CTE},
calendar AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM silver)),
span AS (SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day FROM silver GROUP BY ticker),
missed AS (
  SELECT s.ticker, c.trade_date, c.day_no - row_number() OVER (PARTITION BY s.ticker ORDER BY c.day_no) AS run
  FROM span s JOIN calendar c ON c.trade_date BETWEEN s.first_day AND s.last_day
  WHERE (s.ticker, c.trade_date) NOT IN (SELECT (ticker, trade_date) FROM silver)),
bad AS (SELECT DISTINCT ticker, trade_date, TRUE AS is_bad FROM validated
        WHERE is_valid_record IS NOT TRUE AND ticker IS NOT NULL AND trade_date IS NOT NULL)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days,
       count(is_bad) AS quarantined_days
FROM missed LEFT JOIN bad USING (ticker, trade_date) GROUP BY ticker, run"""

CLOSE_RECONCILIATION_SQL = f"""WITH {VALIDATED_CTE}, {DECODED_CTE},
last_ticks AS (
  SELECT symbol AS ticker, CAST(event_time AS DATE) AS trade_date, source_system AS tick_source, price AS tick_close
  FROM ticks WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(event_time AS DATE)
                             ORDER BY event_time DESC, enqueued_time DESC, seq_no DESC) = 1),
bars AS (
  SELECT ticker, trade_date, source_system AS bar_source, close_price AS bar_close
  FROM enforced WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, source_system
                             ORDER BY ingestion_timestamp DESC, record_id DESC) = 1)
SELECT ticker, trade_date, bar_source, tick_source, tick_close, bar_close, bar_close - tick_close AS close_diff,
       CASE WHEN tick_close <> 0 THEN 100 * (bar_close - tick_close) / tick_close END AS diff_pct
FROM bars FULL JOIN last_ticks USING (ticker, trade_date)"""

ANOMALY_TRIAGE_SQL = f"""WITH {GOLD_CTE}, {SILVER_TICKS_CTE},
traded AS (
  SELECT symbol AS ticker, CAST(event_time AS DATE) AS trade_date, count(*) AS n, median(price) AS tick_price
  FROM silver_ticks GROUP BY ALL),
z AS (
  SELECT ticker, trade_date, source_system, close_price, z_close, coalesce(n, 0) AS tick_count, tick_price,
         (tick_price - mean_close) / std_close AS z_tick
  FROM gold LEFT JOIN traded USING (ticker, trade_date) WHERE is_price_anomaly)
SELECT *, CASE WHEN tick_count = 0 THEN 'no_ticks'
               WHEN abs(z_tick) >= 3.0 AND sign(z_tick) = sign(z_close) THEN 'confirmed' ELSE 'contradicted' END AS finding
FROM z"""

TICK_ALERTS_SQL = f"""WITH {SILVER_CTE}, {DECODED_CTE},
closes AS (SELECT ticker, avg(close_price) AS mean_close, stddev_pop(close_price) AS std_close FROM silver GROUP BY ticker)
SELECT seq_no, symbol, event_time, t.source_system, price, mean_close, std_close, (price - mean_close) / std_close AS z_score
FROM ticks t JOIN closes ON symbol = ticker
WHERE isfinite(price) AND CASE WHEN std_close > 0 THEN abs((price - mean_close) / std_close) >= 3.0 END"""

_REPAIRED_TICKER = "translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

RECOVERY_SQL = f"""WITH {SILVER_CTE},
landed AS (SELECT DISTINCT record_id, ticker AS landed_ticker, trade_date AS landed_trade_date FROM bar_landing),
repaired AS (
  SELECT DISTINCT v.* REPLACE (
      CASE WHEN is_valid_ticker THEN ticker ELSE {_REPAIRED_TICKER} END AS ticker,
      coalesce(trade_date, CAST(coalesce(
        CASE WHEN regexp_full_match(landed_trade_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(landed_trade_date, '%Y/%m/%d') END,
        CASE WHEN regexp_full_match(landed_trade_date, '[0-9]{{8}}') THEN try_strptime(landed_trade_date, '%Y%m%d') END) AS DATE)) AS trade_date),
    landed_ticker, landed_trade_date
  FROM validated v JOIN landed USING (record_id) WHERE is_valid_record IS NOT TRUE),
recovered AS (
  SELECT * FROM repaired
  WHERE ticker IN (SELECT ticker FROM ref) AND trade_date IS NOT NULL
    AND rule_price_positive AND rule_volume_positive AND rule_high_gte_low),
merged AS (
  SELECT record_id FROM (SELECT ticker, trade_date, ingestion_timestamp, record_id FROM silver
                         UNION ALL SELECT ticker, trade_date, ingestion_timestamp, record_id FROM recovered)
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1)
SELECT record_id, batch_id, landed_ticker, landed_trade_date, ticker, trade_date, close_price, source_system,
       record_id IN (SELECT record_id FROM merged) AS in_silver
FROM recovered"""


def recall_sql(source: str, first_batch: str, last_batch: str) -> str:
    covered = f"(source_system = '{source}' AND batch_id BETWEEN '{first_batch}' AND '{last_batch}')"
    return f"""WITH {SILVER_CTE},
rest AS (
  SELECT * FROM validated WHERE is_valid_record AND NOT coalesce({covered}, FALSE)
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1)
SELECT s.ticker, s.trade_date, s.record_id AS recalled_record_id, s.close_price AS recalled_close,
       CASE WHEN r.record_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       r.record_id AS restored_record_id, r.source_system AS restored_source, r.close_price AS restored_close
FROM (SELECT * FROM silver WHERE {covered}) s LEFT JOIN rest r ON r.ticker = s.ticker AND r.trade_date = s.trade_date"""
