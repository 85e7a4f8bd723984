"""Alerts on tick prices far from their ticker's daily closes, raised while the stream runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketdq.functions.columns import finite_or_null
from marketdq.operators.anomaly import zscore
from marketdq.operators.decode import decode_ticks
from marketdq.operators.sizing import join_small
from marketdq.sinks.versioned import read_current, write_version

ALERT_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
    *[T.StructField(name, T.DoubleType()) for name in ("price", "mean_close", "std_close", "z_score")],
    T.StructField("alert_ts", T.TimestampType()),
])


@dataclass(frozen=True)
class AlertTables:
    """Folders of the alerts, the stream's checkpoint and the statistics it compares with."""
    root: str

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def closes(self) -> str:
        return f"{self.root}/closes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def close_statistics(silver: DataFrame) -> DataFrame:
    """Mean and population deviation of each ticker's closes."""
    return silver.groupBy("ticker").agg(F.avg("close_price").alias("mean_close"), F.stddev_pop("close_price").alias("std_close"))


def price_alerts(ticks: DataFrame, closes: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The ticks whose price lies `threshold` deviations or more from the mean close of their symbol.

    Works on batches and streams. Ticks without a finite price or without known closes raise none.
    """
    # Filters do not move below a generator. They would decode each tick once for every use of its fields.
    fields = F.struct("symbol", "event_time", "source_system", "price")
    priced = ticks.select("seq_no", F.inline(F.array(fields))).where(finite_or_null("price").isNotNull()).withColumn("ticker", F.col("symbol"))
    return (join_small(priced, closes, on=["ticker"], how="inner", cut=False)
            .withColumn("z_score", zscore(F.col("price"), F.col("mean_close"), F.col("std_close")))
            .where(F.abs("z_score") >= threshold).withColumn("alert_ts", F.current_timestamp())
            .select(*ALERT_SCHEMA.fieldNames()))


def start_tick_alerts(messages: DataFrame, silver: DataFrame, tables: AlertTables, threshold: float = 3.0,
                      processing_time: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Append an alert for each message of the hub stream with an unusual price.

    The statistics are taken from silver when the stream first starts and kept, so a restart judges the
    messages it has still to read as the first run would have. The file sink and the checkpoint together
    write each alert exactly once.
    """
    spark: SparkSession = messages.sparkSession
    if read_current(spark, tables.closes) is None:
        write_version(close_statistics(silver), tables.closes)
    alerts = price_alerts(decode_ticks(messages), read_current(spark, tables.closes), threshold)
    writer = (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(tables.alerts)


def read_alerts(spark: SparkSession, tables: AlertTables) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(tables.alerts)
