"""Stream landed bars through the silver step, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketdq.plans import jobs
from marketdq.plans.schemas import LANDED_BAR_SCHEMA


def read_landed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Landed bars arriving as files under `path`, oldest first."""
    return (spark.readStream.format(fmt).schema(LANDED_BAR_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(path))


def start_silver_stream(landed: DataFrame, reference: DataFrame, tables: jobs.QualityTables,
                        checkpoint: str, processing_time: str | None = "30 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Validate, quarantine and merge each micro-batch into silver.

    The merge keeps the newest TRUE version per key, which does not depend
    on how rows are cut into micro-batches. Quarantine and metrics are
    written under the micro-batch id as well as the landing batch, so a
    replayed micro-batch replaces its own output and never another's.
    """
    spark = landed.sparkSession

    def step(batch: DataFrame, epoch: int) -> None:
        jobs.silver_step(spark, batch, reference, tables,
                         partition_values={"stream_epoch": epoch})

    writer = landed.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
