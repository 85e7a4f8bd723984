"""Daily bars built from silver ticks, landed like any other delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.operators.sizing import join_small
from marketdq.plans.schemas import LANDED_BAR_SCHEMA, SILVER_TICK_SCHEMA
from marketdq.plans.silver_ticks import TickTables
from marketdq.sinks.steps import complete_steps, read_steps, write_step

BAR_KEY = ["ticker", "trade_date", "source_system"]


def daily_bars(silver_ticks: DataFrame) -> DataFrame:
    """Open, close, high, low and volume per symbol, UTC day of the event and source.

    All are partial aggregates, so a symbol with very many ticks costs each task one row a day.
    """
    day = F.to_date("event_time")
    return (silver_ticks.groupBy(F.col("symbol").alias("ticker"), day.alias("trade_date"), "source_system")
            .agg(F.min_by("price", "event_time").alias("open_price"), F.max_by("price", "event_time").alias("close_price"),
                 F.max("price").alias("high_price"), F.min("price").alias("low_price"), F.sum("volume").alias("volume")))


def land_tick_bars(spark: SparkSession, tables: TickTables, landing: str, at: datetime | None = None) -> int | None:
    """Land the bars of all days with ticks that arrived since the last landing, as one batch.

    Returns its step, None if no ticks arrived. The batch carries the number of the last silver step it covers, so
    a landing that failed is repeated under the same number. Bars of a day with late ticks are landed again and supersede
    the earlier ones. Record ids are negative, apart from those of delivered bars.
    """
    landed = (complete_steps(spark, landing) or [0])[-1]
    steps = complete_steps(spark, tables.silver.steps, after=landed)
    if not steps:
        return None
    new = read_steps(spark, tables.silver.steps, SILVER_TICK_SCHEMA, numbers=steps)
    touched = new.select("symbol", F.to_date("event_time").alias("_day")).distinct()
    ticks = tables.silver.read(spark).withColumn("_day", F.to_date("event_time"))
    bars = daily_bars(join_small(ticks, touched, on=["symbol", "_day"], how="left_semi"))
    clock = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    number = F.xxhash64(*BAR_KEY, F.lit(steps[-1])).bitwiseAND(F.lit((1 << 63) - 1))
    rows = bars.withColumns({"record_id": -1 - number, "trade_date": F.date_format("trade_date", "yyyy-MM-dd"), "volume": F.col("volume").cast("long"),
                             "ingestion_timestamp": clock, "batch_id": F.lit(f"ticks-{steps[-1]:08}")})
    return write_step(rows.select(*LANDED_BAR_SCHEMA.fieldNames()), landing, steps[-1])


def read_tick_bars(spark: SparkSession, landing: str) -> DataFrame:
    """All landed bars from ticks, in the schema the silver bar job takes."""
    return read_steps(spark, landing, LANDED_BAR_SCHEMA)
