"""Shards are whole, even, gapless and mixed alike, whatever the rows."""

from collections import Counter, defaultdict

from marketdq.llm import shards


def test_mixture_and_slots(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 7}", "x", "y") for i in range(1000)]
    rows += [(5, "same", "big", "x", "y")] * 300 + [(None, None, None, None, None)] * 41 + [(7, "", "single", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, _rank string")
    out = shards.interleave(docs, 16).collect()
    assert Counter((r.doc_id, r.text, r.source, r._rank) for r in out) == Counter((a, b, c, e) for a, b, c, _, e in rows)
    slots, mixture = defaultdict(list), Counter()
    for r in out:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert sorted(slots) == list(range(16))
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r[2] for r in rows).items():
        assert all(abs(mixture[s, source] - n / 16) <= 2 for s in range(16)), source


def test_few_and_no_rows(spark):
    schema = "doc_id long, text string, source string"
    assert shards.shard_layout(spark.createDataFrame([], schema)).count() == 0
    got = shards.shard_layout(spark.createDataFrame([(1, "é", "a"), (2, None, None)], schema)).collect()
    assert {(r.doc_id, r.size, r.slot) for r in got} == {(1, 3, 0), (2, 1, 0)} and len({r.shard for r in got}) == 2


def test_files(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "t", "a") for i in range(50)], "doc_id long, text string, source string")
    shards.write_shards(docs, f"{scratch_dir}/shards", 4)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.count() == 50 and back.select("shard").distinct().count() == 4
