"""Corrections to silver after the fact: repair quarantined bars, and withdraw bars a vendor recalled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.functions.rules import KNOWN_TICKER_RULE
from marketdq.operators.lookup import flag_known
from marketdq.operators.sizing import materialize
from marketdq.operators.validate import valid_records, validate_bars
from marketdq.plans.jobs import QualityTables, follow_silver, merge_into_silver, read_quarantine, read_silver, rebuild_keys
from marketdq.plans.layers import SILVER_KEY
from marketdq.plans.schemas import RECALL_SCHEMA, RECALLED_BAR_SCHEMA, RECOVERY_SCHEMA
from marketdq.sinks.steps import complete_steps, read_steps, write_step

RECOVERED_COLUMNS = ("record_id", "batch_id", "landed_ticker", "landed_trade_date", "ticker", "trade_date", "close_price",
                     "source_system", "in_silver")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def repaired_ticker(ticker: Column) -> Column:
    """Without spaces at either end, and with a-z as capitals."""
    return F.translate(F.btrim(ticker, F.lit(" ")), LETTERS, LETTERS.upper())


def repaired_date(text: Column) -> Column:
    """Dates written YYYY/MM/DD or YYYYMMDD in the form YYYY-MM-DD. In others, day and month could be confused."""
    parts = r"^([0-9]{4})(/?)([0-9]{2})\2([0-9]{2})$"
    return F.when(text.rlike(parts), F.regexp_replace(text, parts, "$1-$3-$4")).otherwise(text)


def recoverable(quarantined: DataFrame, landed: DataFrame, reference: DataFrame) -> DataFrame:
    """The quarantined records that pass all rules once ticker and date are written properly.

    Tickers that are listed as landed stay as they are. The rows carry the rule columns and the texts as landed.
    """
    ids = quarantined.select("record_id").distinct()
    rows = flag_known(landed.join(ids, "record_id", "left_semi").dropDuplicates(["record_id"]), reference, out_col="_listed")
    repaired = rows.select(*[c for c in landed.columns if c not in SILVER_KEY],
                           F.when(F.col("_listed"), F.col("ticker")).otherwise(repaired_ticker(F.col("ticker"))).alias("ticker"),
                           repaired_date(F.col("trade_date")).alias("trade_date"))
    as_landed = landed.select("record_id", F.col("ticker").alias("landed_ticker"),
                              F.col("trade_date").alias("landed_trade_date")).dropDuplicates(["record_id"])
    return valid_records(validate_bars(repaired, reference)).drop(KNOWN_TICKER_RULE).join(as_landed, "record_id")


def recover_quarantined(spark: SparkSession, landed: DataFrame, reference: DataFrame, tables: QualityTables,
                        at: datetime | None = None) -> int:
    """Repair what can be repaired in the quarantine and merge it into silver. Returns the number of records.

    Recovered records stay in the quarantine for audit and are marked in the table of recoveries,
    which is written last: a run that failed before repeats the merge, to no effect.
    """
    done = complete_steps(spark, tables.recoveries)
    marked = read_steps(spark, tables.recoveries, RECOVERY_SCHEMA).select("record_id")
    open_rows = read_quarantine(spark, tables).join(marked, "record_id", "left_anti")
    found = materialize(recoverable(open_rows, landed, reference))
    number = found.count()
    if number:
        merge_into_silver(spark, tables, found)
        clock = F.lit(at).cast("timestamp") if at else F.current_timestamp()
        marks = found.withColumn("recovered_at", clock).select(*RECOVERY_SCHEMA.fieldNames())
        write_step(marks, tables.recoveries, done[-1] + 1 if done else 1)
    return number


def read_recoveries(spark: SparkSession, tables: QualityTables) -> DataFrame:
    """All recovered records, and whether each is the row that silver holds for its ticker and day."""
    held = read_silver(spark, tables).select("record_id", F.lit(True).alias("_held"))
    rows = read_steps(spark, tables.recoveries, RECOVERY_SCHEMA)
    return (rows.join(held, "record_id", "left").withColumn("in_silver", F.coalesce("_held", F.lit(False)))
            .select(*RECOVERED_COLUMNS))


def recall_bars(spark: SparkSession, landed: DataFrame, reference: DataFrame, tables: QualityTables,
                source: str, first_batch: str, last_batch: str) -> int:
    """Withdraw the bars a source delivered in a range of batches. Returns the number of the recall.

    The bars leave silver, the best other row of each ticker and day takes their place, and gold and the
    scorecard follow. The recall is kept, so later runs leave its rows out. The bars that were in silver
    are written first, for audit, and the recall before silver changes: repeating a recall that failed
    completes it, and repeating a finished one changes nothing.
    """
    wanted = spark.createDataFrame([(source, first_batch, last_batch)], RECALL_SCHEMA)
    known = complete_steps(spark, tables.recalls)
    same = [n for n in known if read_steps(spark, tables.recalls, RECALL_SCHEMA, numbers=[n]).exceptAll(wanted).isEmpty()]
    number = same[0] if same else (known[-1] + 1 if known else 1)
    covered = (F.col("source_system") == source) & F.col("batch_id").between(first_batch, last_batch)
    recalled = materialize(read_silver(spark, tables).where(covered))
    if not same:
        kept = recalled.select(*SILVER_KEY, F.col("record_id").alias("recalled_record_id"),
                               F.col("close_price").alias("recalled_close"), F.lit(number).alias("recall_no"))
        write_step(kept, f"{tables.recalls}_bars", number)
        write_step(wanted.coalesce(1), tables.recalls, number)
    if not recalled.isEmpty():
        rebuild_keys(spark, tables, recalled.select(*SILVER_KEY), landed, reference)
    follow_silver(spark, tables)
    return number


def read_recalled(spark: SparkSession, tables: QualityTables, number: int) -> DataFrame:
    """The bars a recall took out of silver, and what silver holds in their place."""
    bars = read_steps(spark, f"{tables.recalls}_bars", RECALLED_BAR_SCHEMA, numbers=[number])
    now = read_silver(spark, tables).select(*SILVER_KEY, F.col("record_id").alias("restored_record_id"),
                                            F.col("source_system").alias("restored_source"), F.col("close_price").alias("restored_close"))
    outcome = F.when(F.col("restored_record_id").isNull(), F.lit("removed")).otherwise(F.lit("restored"))
    return (bars.join(now, SILVER_KEY, "left").withColumn("outcome", outcome)
            .select(*SILVER_KEY, "recalled_record_id", "recalled_close", "outcome", "restored_record_id", "restored_source", "restored_close"))
