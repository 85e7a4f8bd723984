"""Versioned tables, compaction and the join fallback beyond the broadcast limit."""

import math
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import root, spark_rows
from marketdq.operators import grouped
from marketdq.operators.lookup import flag_known
from marketdq.plans import ticks
from marketdq.plans.layers import landed_bars, ticker_reference
from marketdq.plans.schemas import LANDED_BAR_SCHEMA
from marketdq.sinks.versioned import current_version, read_current, write_version
from marketdq.sinks.writers import compact


def test_shuffle_join_beyond_broadcast_limit(spark):
    folder = root("odd")
    bars, ref = landed_bars(spark, folder), ticker_reference(spark, folder)
    assert spark_rows(flag_known(bars, ref, broadcast_rows=0)) == spark_rows(flag_known(bars, ref))
    t = ticks.decoded_ticks(spark, folder).select("seq_no", "symbol", "price")
    small = grouped.zscores(t, ["symbol"], {"price": "price"}, max_rows=0)
    assert spark_rows(small) == spark_rows(grouped.zscores(t, ["symbol"], {"price": "price"}))


def test_compaction_keeps_every_value(spark):
    folder = root("odd")
    work = tempfile.mkdtemp(prefix="marketdq-compact-")
    table = os.path.join(work, "bars")
    write_version(landed_bars(spark, folder).repartition(50), table)
    before = read_current(spark, table, LANDED_BAR_SCHEMA)
    n_files_before = len([f for f in os.listdir(os.path.join(table, "v00000001")) if f.endswith(".parquet")])
    rows_before = spark_rows(before)
    assert compact(before, table, max_records_per_file=1000) == 2
    after = read_current(spark, table, LANDED_BAR_SCHEMA)
    assert current_version(spark, table) == 2
    files = [f for f in os.listdir(os.path.join(table, "v00000002")) if f.endswith(".parquet")]
    assert len(files) < n_files_before
    assert spark_rows(after) == rows_before
    assert after.where(F.isnan("close_price")).count() == before.where(F.isnan("close_price")).count()


def test_compaction_by_a_text_column_keeps_empty_text_apart_from_null(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="marketdq-compact-"), "t")
    rows = spark.createDataFrame([("", 1), (None, 2), ("a b/c", 3)], "source string, n int")
    compact(rows, table, max_records_per_file=10, partition_by=["source"])
    assert sorted(map(tuple, read_current(spark, table, rows.schema).collect()), key=str) == [("", 1), ("a b/c", 3), (None, 2)]
