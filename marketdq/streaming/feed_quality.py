"""Quality of each tick feed per five minutes, readable while the stream runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketdq.functions import pct
from marketdq.operators.decode import decode_ticks
from marketdq.plans.silver_ticks import judge_ticks
from marketdq.sinks.steps import read_steps, write_step

COUNT_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("total_messages", T.LongType()),
    T.StructField("clean_messages", T.LongType()),
])


@dataclass(frozen=True)
class FeedQualityTables:
    """Folders of the counts and of the stream's checkpoint."""
    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def count_clean(messages: DataFrame, reference: DataFrame, minutes: int = 5) -> DataFrame:
    """All and clean messages per source and window of the time the hub accepted them."""
    judged = judge_ticks(decode_ticks(messages), reference)
    return (judged.groupBy("source_system", F.window("enqueued_time", f"{minutes} minutes")["start"].alias("window_start"))
            .agg(F.count("*").alias("total_messages"), F.count_if("is_valid_record").alias("clean_messages")))


def start_feed_quality(messages: DataFrame, reference: DataFrame, tables: FeedQualityTables,
                       processing_time: str | None = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Count each micro-batch into a step of its own.

    Readers add the steps up, so a message counts in its window however late it is read, no state is kept between
    micro-batches, and a repeated one replaces its counts.
    """
    def step(batch: DataFrame, epoch: int) -> None:
        write_step(count_clean(batch, reference).coalesce(1), tables.counts, epoch + 1)

    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_feed_quality(spark: SparkSession, tables: FeedQualityTables, least_score: float = 85.0) -> DataFrame:
    """Score of each source and window so far, and whether it is below `least_score`."""
    total = [F.sum(c).alias(c) for c in ("total_messages", "clean_messages")]
    return (read_steps(spark, tables.counts, COUNT_SCHEMA).groupBy("source_system", "window_start").agg(*total)
            .withColumn("dq_score", pct("clean_messages", "total_messages"))
            .withColumn("is_breach", F.col("dq_score") < least_score))
