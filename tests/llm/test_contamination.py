"""Items found in documents equal a comparison of all shingle sets."""

import os
import re

import pytest

from marketdq.llm import contamination


def sets(text):
    words = re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", " ", (text or "").lower()).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compare(spark, docs, items, **options):
    got = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                                   spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    want = []
    for d, text, _ in docs:
        own = sets(text)
        for i, item in set(items):
            s = sets(item)
            if i is not None and s and len(s & own) >= 0.8 * len(s) - 1e-9:
                want.append((d, i, len(s & own), len(s)))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:4]) for r in got)
    return want


def test_corpus_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text, "x") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert len(compare(spark, docs, items)) > 10


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 60])
def test_parts_marks_and_odd_texts(spark, block_bytes, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    monkeypatch.setattr(contamination.item_indexes, "__defaults__", (0.8, block_bytes))
    items = [(1, item), (1, item), (2, "Short one"), (3, None), (4, ""), (None, item), (5, "É à la carte, merci bien"), (6, "..!")]
    docs = [(1, f"before «{item.upper()}», after", ""), (2, item.replace("seven", "7"), ""), (3, None, ""), (4, "", ""),
            (5, "short ONE.", ""), (6, "a short one", ""), (None, item[:70], ""), (8, "x " * 90_000 + item, ""),
            (9, "é À la (carte) merci bien", ""), (1, item, ""), (10, item[8:], "")]
    assert compare(spark, docs, items)
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    kept = contamination.without_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 6} and kept.columns == frame.columns
    assert contamination.find_leaks(frame.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0
