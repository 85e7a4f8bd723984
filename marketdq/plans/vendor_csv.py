"""Vendor CSV drops: per-file quality and backfill into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.functions import pct
from marketdq.functions.rules import KNOWN_TICKER_RULE
from marketdq.operators.csv_parse import parse_bar_csv_lines
from marketdq.operators.lookup import flag_known
from marketdq.operators.validate import VERDICT, apply_rules
from marketdq.plans.layers import ticker_reference
from marketdq.sources.csv_drops import read_csv_lines
from marketdq.sources.tables import BAR_CSV_LINES, read_table


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BAR_CSV_LINES)


def apply_csv_rules(parsed: DataFrame, reference: DataFrame) -> DataFrame:
    """The six bar rules and the verdict applied to parsed CSV values."""
    return apply_rules(flag_known(parsed, reference, out_col=KNOWN_TICKER_RULE))


def file_quality(lines: DataFrame, reference: DataFrame) -> DataFrame:
    """Per file: data rows, malformed lines, TRUE verdicts and the validity score.

    A file whose only line is its header still gets a row, with zero rows
    and a NULL score.
    """
    checked = apply_csv_rules(parse_bar_csv_lines(lines), reference)
    stats = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt_rows"),
        F.count_if(F.col(VERDICT).eqNullSafe(True)).alias("valid_rows"))
    files = lines.select("file_name").distinct()
    zero = F.lit(0).cast("long")
    return (files.join(stats, "file_name", "left")
            .select("file_name",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("data_rows", "corrupt_rows", "valid_rows")])
            .withColumn("dq_score", pct("valid_rows", "data_rows")))


def csv_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, malformed lines and validity score of each vendor CSV file."""
    return file_quality(csv_lines(spark, root), ticker_reference(spark, root))


def csv_bars_as_landed(parsed: DataFrame, batch_id: str, loaded_at) -> DataFrame:
    """Parsed CSV bars in the landed bar layout, ready for the silver step.

    The record id is a hash of file name and line number, stable across
    reloads; the load time is the ingestion time and the load names the
    batch. Malformed lines keep their parsed values; the rules decide.
    """
    return parsed.select(
        F.xxhash64("file_name", "line_no").alias("record_id"), "ticker", "open_price",
        "close_price", "high_price", "low_price", "volume",
        F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"), "source_system",
        loaded_at.alias("ingestion_timestamp"), F.lit(batch_id).alias("batch_id"))


def read_bar_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bars parsed from every CSV file under `folder`, named relative to it, in batch."""
    return parse_bar_csv_lines(read_csv_lines(spark, folder))
