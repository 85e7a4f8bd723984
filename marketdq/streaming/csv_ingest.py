"""Stream vendor CSV drops into the bronze bar table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketdq.operators.csv_parse import parse_bar_csv_lines
from marketdq.sources.csv_drops import stream_csv_lines

BRONZE_BAR_CSV_COLUMNS = (
    "file_name", "line_no", "ticker", "open_price", "close_price", "high_price", "low_price",
    "volume", "trade_date", "source_system", "corrupt_record", "ingestion_timestamp", "batch_id",
)


def csv_bars_with_lineage(lines: DataFrame, batch_id: str,
                          loaded_at: Column | None = None) -> DataFrame:
    """Parsed CSV bars stamped with the load time and the load's batch id."""
    return (parse_bar_csv_lines(lines)
            .withColumns({
                "ingestion_timestamp": loaded_at if loaded_at is not None else F.current_timestamp(),
                "batch_id": F.lit(batch_id),
            })
            .select(*BRONZE_BAR_CSV_COLUMNS))


def start_csv_ingest(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                     max_files_per_trigger: int = 100, batch_id: str | None = None,
                     processing_time: str | None = "1 minute",
                     available_now: bool = False) -> StreamingQuery:
    """Watch `landing` for CSV files and append their bars to `bronze_path`.

    The file source remembers the files it has read in its checkpoint, so a
    restart or rerun adds no line twice.
    """
    batch_id = batch_id or f"csv-{uuid.uuid4().hex[:12]}"
    bars = csv_bars_with_lineage(stream_csv_lines(spark, landing, max_files_per_trigger), batch_id)
    writer = (bars.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start(bronze_path)
