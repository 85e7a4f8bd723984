"""Fixed schemas of the stored layers, used when reading them back."""

from __future__ import annotations

from pyspark.sql import types as T

from marketdq.functions.rules import ALL_RULES

SILVER_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    *SILVER_SCHEMA.fields,
    *[T.StructField(name, T.BooleanType()) for name in (*ALL_RULES, "is_valid_record")],
    T.StructField("failed_rules", T.ArrayType(T.StringType())),
    T.StructField("quarantine_reason", T.StringType()),
    T.StructField("quarantine_timestamp", T.TimestampType()),
])

LANDED_BAR_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

HUB_MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("hub_partition", T.IntegerType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

BRONZE_TICK_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("corrupt_record", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("record_quality", T.StringType()),
])

SILVER_TICK_SCHEMA = T.StructType([BRONZE_TICK_SCHEMA[name] for name in (
    "symbol", "event_time", "source_system", "price", "volume", "seq_no", "enqueued_time")])

TICK_QUARANTINE_SCHEMA = T.StructType([
    *SILVER_TICK_SCHEMA.fields,
    T.StructField("corrupt_record", T.StringType()),
    T.StructField("failed_rules", T.ArrayType(T.StringType())),
    T.StructField("quarantine_reason", T.StringType()),
    T.StructField("quarantine_timestamp", T.TimestampType()),
])

RECALL_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("recalled_source", "first_batch", "last_batch")])

# A quarantined record that was repaired: the row offered to silver, and what was landed.
RECOVERY_SCHEMA = T.StructType([
    *SILVER_SCHEMA.fields,
    T.StructField("landed_ticker", T.StringType()),
    T.StructField("landed_trade_date", T.StringType()),
    T.StructField("recovered_at", T.TimestampType()),
])

RECALLED_BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("recalled_record_id", T.LongType()),
    T.StructField("recalled_close", T.DoubleType()),
    T.StructField("recall_no", T.IntegerType()),
])
