"""DuckDB statements that state what the tick reports return.

They decode the message bodies with DuckDB's own JSON functions, an
independent reading of the same decoding rules, over the tick_messages
table registered as a view under its name.
"""

from __future__ import annotations

from marketdq.plans.bars_sql import pct_sql

_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')"
_INSTANT = ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
            "(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")

DECODED_CTE = f"""msgs AS (
  SELECT seq_no, hub_partition, enqueued_time, body, decode(body) AS t FROM tick_messages),
shaped AS (
  SELECT *, CASE WHEN body IS NULL THEN 'missing_body'
                 WHEN octet_length(body) = 0 THEN 'empty_body'
                 WHEN NOT (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE FALSE END)
                   THEN 'malformed'
            END AS shape_failure
  FROM msgs),
typed AS (
  SELECT *,
    CASE WHEN shape_failure IS NULL THEN json_type(t, '$.price') END AS price_type,
    CASE WHEN shape_failure IS NULL THEN json_type(t, '$.volume') END AS volume_type,
    CASE WHEN shape_failure IS NULL THEN json_type(t, '$.event_time') END AS time_type
  FROM shaped),
valued AS (
  SELECT *,
    CASE WHEN shape_failure IS NULL THEN json_extract_string(t, '$.symbol') END AS symbol,
    CASE WHEN shape_failure IS NULL THEN json_extract_string(t, '$.source_system') END AS source_system,
    CASE WHEN price_type IN {_NUMBER_TYPES} THEN CAST(json_extract_string(t, '$.price') AS DOUBLE) END AS price,
    CASE WHEN volume_type IN {_NUMBER_TYPES} THEN CAST(json_extract_string(t, '$.volume') AS DOUBLE) END AS volume,
    CASE WHEN time_type = 'VARCHAR'
              AND regexp_full_match(json_extract_string(t, '$.event_time'), '{_INSTANT}')
         THEN try_cast(json_extract_string(t, '$.event_time') AS TIMESTAMPTZ) END AS event_time
  FROM typed),
decoded AS (
  SELECT *, CASE WHEN shape_failure IS NOT NULL THEN shape_failure
                 WHEN (price_type IS NOT NULL AND price_type <> 'NULL' AND price IS NULL)
                   OR (volume_type IS NOT NULL AND volume_type <> 'NULL' AND volume IS NULL)
                   OR (time_type IS NOT NULL AND time_type <> 'NULL' AND event_time IS NULL)
                 THEN 'bad_field' END AS decode_failure
  FROM valued),
ticks AS (
  SELECT seq_no, hub_partition, enqueued_time, symbol, event_time, price, volume, source_system,
    CASE WHEN decode_failure IN ('malformed', 'bad_field') THEN t END AS corrupt_record, decode_failure
  FROM decoded)"""

_USABLE = "CASE WHEN NOT isnan({c}) THEN {c} END"

GOLD_TICKS_CTE = DECODED_CTE + f""",
tick_stats AS (
  SELECT *, avg({_USABLE.format(c='price')}) OVER w AS mean_price,
    stddev_pop({_USABLE.format(c='price')}) OVER w AS std_price,
    avg({_USABLE.format(c='volume')}) OVER w AS mean_volume,
    stddev_pop({_USABLE.format(c='volume')}) OVER w AS std_volume
  FROM ticks WINDOW w AS (PARTITION BY symbol)),
gold_ticks AS (
  SELECT *, CASE WHEN std_price <> 0 AND NOT isnan(price) THEN (price - mean_price) / std_price END AS z_price,
    CASE WHEN std_volume <> 0 AND NOT isnan(volume) THEN (volume - mean_volume) / std_volume END AS z_volume
  FROM tick_stats),
flagged_ticks AS (
  SELECT *, coalesce(abs(z_price) >= 3.0, FALSE) AS is_price_anomaly,
    coalesce(abs(z_volume) >= 3.0, FALSE) AS is_volume_anomaly
  FROM gold_ticks)"""

DECODE_FAILURES_SQL = f"""WITH {DECODED_CTE}
SELECT seq_no, hub_partition, enqueued_time, decode_failure AS failure, t AS body_text
FROM decoded WHERE decode_failure IS NOT NULL"""

DECODED_TICKS_SQL = f"""WITH {DECODED_CTE}
SELECT seq_no, enqueued_time, symbol, event_time, price, volume, source_system, corrupt_record
FROM ticks"""

GOLD_TICK_SCORES_SQL = f"""WITH {GOLD_TICKS_CTE}
SELECT seq_no, symbol, event_time, price, volume, source_system, mean_price, std_price,
  z_price AS z_score, is_price_anomaly AS is_anomaly,
  CASE WHEN is_price_anomaly THEN 'price_zscore' END AS anomaly_reason
FROM flagged_ticks"""

PRICE_VOLUME_ANOMALIES_SQL = f"""WITH {GOLD_TICKS_CTE}
SELECT seq_no, symbol, price, volume, z_price, z_volume, is_price_anomaly, is_volume_anomaly,
  is_price_anomaly OR is_volume_anomaly AS is_anomaly
FROM flagged_ticks"""

IQR_PRICE_ANOMALIES_SQL = f"""WITH {DECODED_CTE},
q AS (
  SELECT seq_no, symbol, price,
    quantile_cont({_USABLE.format(c='price')}, 0.25) OVER w AS price_q1,
    quantile_cont({_USABLE.format(c='price')}, 0.75) OVER w AS price_q3
  FROM ticks WINDOW w AS (PARTITION BY symbol))
SELECT seq_no, symbol, price, price_q1, price_q3,
  coalesce(NOT isnan(price) AND (price < price_q1 - 1.5 * (price_q3 - price_q1)
                                 OR price > price_q3 + 1.5 * (price_q3 - price_q1)), FALSE) AS is_iqr_anomaly
FROM q"""

ROLLING_PRICE_STATS_SQL = f"""WITH {DECODED_CTE}
SELECT seq_no, symbol, event_time, price,
  avg({_USABLE.format(c='price')}) OVER w AS price_avg_7,
  stddev_pop({_USABLE.format(c='price')}) OVER w AS price_std_7
FROM ticks WHERE symbol IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY event_time, seq_no ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

TICK_NULL_PROFILE_SQL = f"""WITH {DECODED_CTE},
per AS (
  SELECT source_system, count(*) AS n, count_if(symbol IS NULL) AS c_symbol,
    count_if(event_time IS NULL) AS c_event_time,
    count_if(price IS NULL OR isnan(price)) AS c_price,
    count_if(volume IS NULL OR isnan(volume)) AS c_volume
  FROM ticks GROUP BY source_system),
long AS (
  UNPIVOT per ON c_symbol AS 'symbol', c_event_time AS 'event_time', c_price AS 'price',
    c_volume AS 'volume' INTO NAME field_name VALUE null_count)
SELECT source_system, field_name, n AS total_records, CAST(null_count AS BIGINT) AS null_count,
  {pct_sql('null_count', 'n')} AS null_pct
FROM long"""

TICK_DUPLICATE_RATE_SQL = f"""WITH {DECODED_CTE},
per AS (
  SELECT source_system, count(*) AS total_records,
    (SELECT count(*) FROM (SELECT DISTINCT symbol, event_time FROM ticks t2
                           WHERE t2.source_system IS NOT DISTINCT FROM t1.source_system)) AS distinct_keys
  FROM ticks t1 GROUP BY source_system)
SELECT source_system, total_records, distinct_keys, total_records - distinct_keys AS duplicate_records,
  {pct_sql('total_records - distinct_keys', 'total_records')} AS duplicate_rate_pct
FROM per"""

TICK_ANOMALY_RATE_SQL = f"""WITH {GOLD_TICKS_CTE}
SELECT symbol, count(*) AS total_records, count_if(is_price_anomaly) AS anomaly_count,
  {pct_sql('count_if(is_price_anomaly)', 'count(*)')} AS anomaly_rate_pct
FROM flagged_ticks GROUP BY symbol"""

TICK_SCORECARD_SQL = f"""WITH {GOLD_TICKS_CTE}
SELECT CAST(event_time AS DATE) AS report_date, symbol, source_system, count(*) AS total_records,
  count_if(is_price_anomaly) AS anomaly_count, count(*) - count_if(is_price_anomaly) AS clean_count,
  {pct_sql('count(*) - count_if(is_price_anomaly)', 'count(*)')} AS dq_score
FROM flagged_ticks WHERE event_time IS NOT NULL GROUP BY ALL"""

TICK_LATE_ARRIVALS_SQL = f"""WITH {DECODED_CTE},
h AS (
  SELECT source_system, event_time,
    (epoch_us(enqueued_time) - epoch_us(event_time)) / 3600000000.0 AS hours FROM ticks),
b AS (
  SELECT source_system, hours,
    CASE WHEN event_time IS NULL THEN 'no_event_time' WHEN hours < 0 THEN 'ahead'
         WHEN hours < 1 THEN 'on_time' WHEN hours < 6 THEN 'late_1h_6h'
         WHEN hours < 24 THEN 'late_6h_24h' WHEN hours < 72 THEN 'late_24h_72h'
         ELSE 'late_over_72h' END AS lateness_bucket
  FROM h),
c AS (
  SELECT source_system, lateness_bucket, count(*) AS message_count, max(hours) AS max_lateness_hours
  FROM b GROUP BY ALL)
SELECT source_system, lateness_bucket, message_count,
  {pct_sql('message_count', 'sum(message_count) OVER (PARTITION BY source_system)')} AS share_pct,
  max_lateness_hours
FROM c"""

SILVER_TICKS_CTE = DECODED_CTE + """,
silver_ticks AS (
  SELECT symbol, event_time, source_system, price, volume, seq_no, enqueued_time
  FROM ticks
  WHERE symbol IN (SELECT ticker FROM ticker_reference) AND event_time IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, event_time, source_system
                             ORDER BY enqueued_time DESC, seq_no DESC) = 1)"""

SILVER_TICKS_SQL = f"WITH {SILVER_TICKS_CTE} SELECT * FROM silver_ticks"

TICK_BARS_SQL = f"""WITH {SILVER_TICKS_CTE}
SELECT symbol AS ticker, CAST(event_time AS DATE) AS trade_date, source_system,
       arg_min(price, event_time) AS open_price, arg_max(price, event_time) AS close_price,
       max(price) AS high_price, min(price) AS low_price, sum(volume) AS volume
FROM silver_ticks GROUP BY ALL"""

FEED_QUALITY_SQL = f"""WITH {DECODED_CTE},
counts AS (
  SELECT source_system, time_bucket(INTERVAL 5 MINUTE, enqueued_time) AS window_start, count(*) AS total_messages,
    count_if(coalesce(symbol IN (SELECT ticker FROM ticker_reference WHERE ticker IS NOT NULL) AND event_time IS NOT NULL
             AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0, FALSE)) AS clean_messages
  FROM ticks GROUP BY ALL)
SELECT *, {pct_sql('clean_messages', 'total_messages')} AS dq_score,
       {pct_sql('clean_messages', 'total_messages')} < 85.0 AS is_breach
FROM counts"""
