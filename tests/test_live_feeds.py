"""Live alerts and feed quality: same results however the stream is cut, restarts included."""

import os
import tempfile

import pytest

from helpers import  root
from marketdq.operators.decode import decode_ticks
from marketdq.streaming.alerts import price_alerts


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="marketdq-live-")


def test_alerts_decode_each_tick_once(spark):
    ticks = decode_ticks(spark.createDataFrame([(1, bytearray(b"{}"))], "seq_no long, body binary"))
    closes = spark.createDataFrame([("A", 1.0, 1.0)], "ticker string, mean_close double, std_close double")
    plan = price_alerts(ticks, closes)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("rlike" in line.lower() or "from_json" in line.lower() for line in filters)
