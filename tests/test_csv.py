"""CSV line parsing against a brute-force parser, and the CSV file stream."""

import os
import re
import tempfile
from datetime import date

import pytest

from helpers import root
from marketdq.operators.csv_parse import parse_bar_csv_lines
from marketdq.plans.layers import ticker_reference
from marketdq.sources.tables import read_table
from marketdq.streaming.csv_ingest import start_csv_ingest

DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INT = re.compile(r"[+-]?[0-9]+")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def split_fields(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def as_day(s):
    if not DAY.fullmatch(s):
        return None
    try:
        return date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def parse(file_name, line_no, line):
    if line_no == 1:
        return None
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    parts = split_fields(text)
    raw = []
    for i in range(8):
        f = parts[i] if i < len(parts) else None
        if f is not None and len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        raw.append(f if f else None)
    bad = len(parts) != 8
    vals = [raw[0]]
    for f in raw[1:5]:
        v = float(f) if f is not None and DEC.fullmatch(f) else None
        bad |= f is not None and v is None
        vals.append(v)
    vol = int(raw[5]) if raw[5] is not None and INT.fullmatch(raw[5]) else None
    bad |= raw[5] is not None and vol is None
    day = as_day(raw[6]) if raw[6] is not None else None
    bad |= raw[6] is not None and day is None
    vals += [vol, day, raw[7]]
    return (file_name, line_no, *vals, text if bad else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, scale):
    lines = read_table(spark, root(scale), "bar_csv_lines")
    want = sorted(filter(None, (parse(r.file_name, r.line_no, r.line) for r in lines.collect())),
                  key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in parse_bar_csv_lines(lines).collect()), key=lambda r: (r[0], r[1]))
    assert got == want


def test_odd_lines(spark):
    # Made-up lines covering quoting, separators, short and long rows.
    rows = [("f.csv", 1, "﻿ticker,open_price,close_price,high_price,low_price,volume,trade_date,source_system"),
            ("f.csv", 2, '"AB",1.5,2,3,-1,"1,000",2024-01-05,vendor_eod\r'),
            ("f.csv", 3, ""), ("f.csv", 4, "\r"), ("f.csv", 5, "# end of file"),
            ("f.csv", 6, "X,,n/a,3,2,10,2024-02-30,src,extra"),
            ("f.csv", 7, " Y ,1,1,1,1,+5,2024-01-02, primary_feed ")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in parse_bar_csv_lines(df).collect()}
    assert sorted(got) == [2, 5, 6, 7]
    assert got[2].ticker == "AB" and got[2].volume is None and got[2].corrupt_record.endswith("vendor_eod")
    assert got[5].ticker == "# end of file" and got[5].corrupt_record == "# end of file"
    assert got[6].close_price is None and got[6].trade_date is None and got[6].corrupt_record
    assert got[7].ticker == " Y " and got[7].volume == 5 and got[7].corrupt_record is None
    assert got[7].source_system == " primary_feed "


def test_file_stream_adds_no_line_twice(spark):
    work = tempfile.mkdtemp(prefix="marketdq-csv-")
    landing = os.path.join(work, "landing")
    os.makedirs(os.path.join(landing, "eod", "src", "20240105"))

    def drop(name, body):
        with open(os.path.join(landing, "eod", "src", "20240105", name), "w", newline="") as f:
            f.write(body)

    header = "ticker,open_price,close_price,high_price,low_price,volume,trade_date,source_system\n"
    drop("a.csv", header + "A,1,2,3,1,10,2024-01-05,src\nB,1,2,3,1,10,2024-01-05,src\n")
    drop("b.csv", header + "C,1,2,3,1,10,2024-01-05,src\r\n\r\n")
    out, ck = os.path.join(work, "bronze"), os.path.join(work, "ck")
    start_csv_ingest(spark, landing, out, ck, max_files_per_trigger=1, available_now=True).awaitTermination()
    first = spark.read.parquet(out)
    assert sorted(r.ticker for r in first.collect()) == ["A", "B", "C"]
    assert {r.file_name for r in first.collect()} == {"eod/src/20240105/a.csv", "eod/src/20240105/b.csv"}
    start_csv_ingest(spark, landing, out, ck, max_files_per_trigger=1, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 3
    drop("c.csv", header + "D,1,2,3,1,10,2024-01-05,src\n")
    start_csv_ingest(spark, landing, out, ck, max_files_per_trigger=1, available_now=True).awaitTermination()
    assert sorted(r.ticker for r in spark.read.parquet(out).collect()) == ["A", "B", "C", "D"]


def test_folder_read_round_trips_the_lines_table(spark):
    from marketdq.plans.vendor_csv import read_bar_csv

    lines = read_table(spark, root("odd"), "bar_csv_lines")
    folder = tempfile.mkdtemp(prefix="marketdq-drops-")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, file_lines in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(file_lines))
    got = sorted(tuple(r) for r in read_bar_csv(spark, folder).collect())
    want = sorted(tuple(r) for r in parse_bar_csv_lines(lines).collect())
    assert got == want


def test_stray_quotes_and_very_long_quoted_fields(spark):
    """Lines made up for the test."""
    from marketdq.operators.csv_parse import split_fields

    lines = ['a\x01b,5" note', '"a,b",c', 'x,"' + '""' * 200_000 + '",y']
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields("line").alias("f")).collect()]
    assert got[:2] == [["a\x01b", '5" note'], ['"a,b"', "c"]] and len(got[2]) == 3
