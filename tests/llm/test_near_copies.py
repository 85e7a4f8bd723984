"""Groups of near copies equal those of a comparison of all shingle sets."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketdq.llm import near_copies


def expected(docs, size):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    holders, up = defaultdict(list), {i: i for i in sets}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for i, s in sets.items():
        for gram in s:
            holders[gram].append(i)
    for i, s in sets.items():
        shared = defaultdict(int)
        for gram in s:
            for j in holders[gram]:
                if j < i:
                    shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = top(i), top(j)
                up[max(a, b)] = min(a, b)
    return {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_corpus_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = [(r.doc_id, r.text) for r in table.collect()]
    assert {tuple(r) for r in near_copies.near_copy_groups(table, 4).collect()} == expected(docs, 4)


@pytest.mark.parametrize("node_rows", [128, 5])
def test_large_groups_chains_and_odd_texts(spark, node_rows, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE_ROWS", node_rows)
    monkeypatch.setattr(near_copies, "LAST_ROWS", node_rows)
    monkeypatch.setattr(near_copies, "PART_ROWS", node_rows)
    rng = random.Random(4)
    base = [f"w{rng.randrange(10_000)}" for _ in range(150)]
    docs = [(1, ""), (2, None), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "x " * 40_000)]
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(150)] = f"n{rng.randrange(10_000)}"
        docs.append((100 + i, " ".join(words)))
    for i in range(12):
        base = base[6:] + [f"c{i}{k}" for k in range(6)]
        docs.append((300 - i, " ".join(base)))
    rows = [(*d, "x") for d in docs + [docs[10], docs[3]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = near_copies.near_copy_groups(frame, 4).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(docs, 4)


def test_common_shingles_and_joining_links(monkeypatch):
    monkeypatch.setattr(near_copies, "COLUMNS", 7)
    rng = random.Random(6)
    sets = [np.array(sorted(rng.sample(range(60), rng.randrange(1, 40))), np.uint64) for _ in range(20)]
    left, right = np.arange(0, 9), np.arange(5, 20)
    shared = near_copies.shared_shingles(sets, left, right)
    assert shared.tolist() == [[len(set(sets[i]) & set(sets[j])) for j in right] for i in left]

    pairs = {(i, j) for i in range(50) for j in range(i + 1, 50) if (j - i) % 7 == 0}
    links = near_copies.joining_links(lambda i, others: others[[(i, j) in pairs for j in others.tolist()]], np.arange(50) // 2 * 2)
    assert set(links) <= pairs and len(links) == 24


def test_missing_ids_shared_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    text = "a b c d e f g h"
    rows = near_copies.near_copy_groups(spark.createDataFrame([(None, text), (2, text), (2, "other"), (3, text)], schema)).collect()
    assert sorted(map(str, map(tuple, rows))) == ["(2, 1, 2, True)", "(2, 4, 2, True)", "(3, 4, 2, False)", "(None, 4, None, True)"]
    assert near_copies.near_copy_groups(spark.createDataFrame([], schema)).count() == 0


def test_full_sets_are_built_once_for_each_text(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[1:])), (3, " ".join(words[30:]))], "doc_id long, text string")
    classes = near_copies.materialize(near_copies.sketches(docs, 4))
    members = classes.withColumn("component", F.col("digest"))
    first, second, third = (r.digest for r in classes.orderBy("doc_id").collect())
    near = spark.createDataFrame([(first, second), (first, third)], "a binary, b binary")
    links = near_copies.links_between_groups(near, members, classes, docs, 4, 0.8)
    assert [{bytes(r.a), bytes(r.b)} for r in links.collect()] == [{bytes(first), bytes(second)}]
    # Each step in Python takes a worker of its own in every task: one for the sets and, after a shuffle, one to compare them.
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("EvalPython|MapInArrow|FlatMapGroupsInArrow", plan)) == 2
