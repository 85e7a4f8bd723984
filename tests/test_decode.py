"""The tick decoder against a brute-force decoder built on Python's json module."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import root
from marketdq.operators.decode import decode_ticks
from marketdq.sources.tables import read_table

INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")


def strict_loads(text):
    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constants)


def brute(body):
    """(failure, symbol, event_time, price, volume, source_system, corrupt_record)."""
    if body is None:
        return ("missing_body",) + (None,) * 6
    if len(body) == 0:
        return ("empty_body",) + (None,) * 6
    text = body.decode("utf-8")
    try:
        obj = strict_loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ("malformed", None, None, None, None, None, text)
    bad = False

    def number(k):
        nonlocal bad
        v = obj.get(k)
        if v is None:
            return None
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            bad = True
            return None
        return float(v)

    def text_field(k):
        v = obj.get(k)
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    t = obj.get("event_time")
    when = None
    if t is not None:
        if isinstance(t, str) and INSTANT.fullmatch(t):
            try:
                when = datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
            except ValueError:
                when = None
        if when is None:
            bad = True
    price, volume = number("price"), number("volume")
    return ("bad_field" if bad else None, text_field("symbol"), when, price, volume,
            text_field("source_system"), text if bad else None)


def decoded_rows(df):
    out = {}
    for r in decode_ticks(df).select("seq_no", "decode_failure", "symbol", "event_time", "price",
                                     "volume", "source_system", "corrupt_record").collect():
        out[r[0]] = tuple(r[1:])
    return out


def same(a, b):
    return all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y))
               for x, y in zip(a, b))


def test_made_up_bodies(spark):
    # Made-up message bodies covering each failure kind and edge of the rules.
    bodies = [None, b"", b"PING", b'{"symbol":"A",', b'[{"symbol":"A"}]', b'{"symbol":"A"} trailing',
              b'{"symbol":"A","price":"1.5","volume":2}', b'{"symbol":"A","price":"NaN"}',
              b'{"symbol":"A","price":NaN}', b'{"symbol":"A","price":true}',
              b'{"symbol":"A","event_time":"2024-01-02T10:00:00-05:00","price":3}',
              b'{"symbol":"A","event_time":"2024-01-02T10:00:00"}', b'{"symbol":"A","event_time":"n/a"}',
              b'{"symbol":"A","event_time":12345}', b'{"symbol":"A","event_time":"2024-02-30T10:00:00Z"}',
              b'{ "symbol" : " a\\u00e9 ", "volume" : 1e30, "source_system" : "FEED ", "extra": {"x": 1} }',
              b'{"symbol":null,"price":null,"volume":null}', b"{}", b'{"price":-0.0,"volume":-5}',
              '{"symbol":"ＭＬ","price":1}'.encode("utf-8")]
    df = spark.createDataFrame(list(enumerate(bodies)), "seq_no long, body binary")
    got = decoded_rows(df)
    for i, body in enumerate(bodies):
        assert same(got[i], brute(body)), (body, got[i], brute(body))


def test_hub_table_matches_brute_force(spark):
    messages = read_table(spark, root("odd"), "tick_messages").select("seq_no", "body")
    got = decoded_rows(messages)
    mismatches = [(r.seq_no, r.body) for r in messages.collect() if not same(got[r.seq_no], brute(r.body))]
    assert not mismatches, mismatches[:3]


def test_reports_do_not_depend_on_partitioning(spark):
    from marketdq.plans import bars, ticks

    folder = root("odd")
    results = []
    for n in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append([sorted(map(tuple, f(spark, folder).collect()), key=str)
                        for f in (bars.batch_health, bars.dq_by_date_source, ticks.tick_duplicate_rate)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_plans_run_no_python_and_scan_once(spark):
    from marketdq.plans import bars, ticks

    folder = root("sf0.01")
    for f in (bars.validated, bars.rule_violations, bars.batch_null_profile, bars.gold_bars,
              bars.iqr_anomalies, ticks.price_volume_anomalies, ticks.rolling_price_stats):
        buf = io.StringIO()
        with redirect_stdout(buf):
            f(spark, folder).explain("formatted")
        plan = buf.getvalue()
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan, f.__name__
    for f in (bars.rule_violations, bars.batch_null_profile, bars.batch_scores):
        buf = io.StringIO()
        with redirect_stdout(buf):
            f(spark, folder).explain("formatted")
        assert buf.getvalue().count("bar_landing.parquet") == 1, f.__name__


def test_only_one_whole_object_is_clean(spark):
    """Bodies made up for the test: text or brackets after the first object, and single quotes."""
    bodies = ['{"symbol":"A","price":1}}', '{"symbol":"A","price":1} ]}', '{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"} junk}', "{'symbol':'A'}", '{"symbol":"A"},{"symbol":"B"}',
              '{"symbol":"}x","extra":{"a":1},"price":2}']
    out = decode_ticks(spark.createDataFrame([(b.encode(),) for b in bodies], "body binary")).collect()
    assert [r.decode_failure for r in out] == ["malformed"] * 6 + [None]
    assert [r.corrupt_record for r in out] == bodies[:6] + [None] and out[6].symbol == "}x"
