"""Mined negatives against a full comparison in exact integers, ties and odd rows included."""

import math

import numpy as np
import pytest

from marketdq.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=3, least=50, most=95):
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a in sorted(set(anchors) & usable.keys()):
        label, code = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(code, other)), i) for i, (_, other) in usable.items() if i != a)
        for p_score, p in [x for x in ranked if usable[x[1]][0] == label][:positives]:
            fit = [x for x in ranked if usable[x[1]][0] != label and least * -p_score <= 100 * -x[0] <= most * -p_score]
            out += [(a, p, n, i, -p_score, -score) for n, (score, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    chosen = spark.createDataFrame([(a,) for a in anchors], "vec_id long")
    found = hard_negatives.mine_negatives(table, chosen, **options)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    spread = [(i, [float(np.float32(x)) for x in rng.normal(size=6)], int(rng.integers(3))) for i in range(300)]
    ties = [(1000 + i, [0.5, 0.25, -0.5, 0.0, 1.0, 0.0], i % 2) for i in range(60)]
    skewed = [(2000 + i, [float(np.float32(4.0 / (i + 1))), 0.0, 0.0, 0.0, 0.0, -1.0], i % 3) for i in range(200)]
    return spread + ties + skewed


def test_equals_full_comparison(spark, rows):
    odd = [(5000, None, 1), (5001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (5002, [float("nan")] * 6, 1), (5003, [float("inf")] * 6, 0),
           (5004, [1.0] * 6, None), (None, [1.0] * 6, 1), (5006, [0.0] * 6, 2), rows[3], rows[3]]
    anchors = [r[0] for r in rows if r[0] % 10 == 0] + [5000, 5004, 5006, 9999]
    want = brute_force(rows + odd, anchors)
    assert len(want) > 300 and mined(spark, rows + odd, anchors) == want


def test_blocks_do_not_change_the_result(spark, rows, monkeypatch):
    anchors = [r[0] for r in rows if r[0] % 7 == 0]
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)
    assert mined(spark, rows, anchors, positives=2, negatives=4) == brute_force(rows, anchors, 2, 4)


def test_small_and_odd_tables(spark):
    assert mined(spark, [], []) == []
    assert mined(spark, [(1, [1.0], 0)], [1]) == []
    huge = [(1, [1e7, 1.0], 0), (2, [5e6, 1.0], 0), (3, [4.5e6, 1.0], 1), (4, [1e30, 1.0], 0), (5, [1.0], 1)]
    assert mined(spark, huge, [1, 4]) == brute_force(huge[:3], [1])


def test_search_stops_early_and_misses_nothing():
    rng = np.random.default_rng(5)
    codes = (rng.pareto(1.5, size=(5000, 4)) * 100).astype(np.int64)
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), codes)
    anchor = np.array([5, 0, 3, 1])
    found = [hard_negatives.NONE]
    hard_negatives.top_in_windows(lists, anchor, np.ones(5000, bool), [(-(1 << 63), 1 << 63)], found, 5)
    scores = codes @ anchor
    assert found[0][0].tolist() == np.lexsort((np.arange(5000), -scores))[:5].tolist()
    read = 0
    for rows, _, threshold in hard_negatives.search(lists, anchor):
        read += len(rows)
        if threshold < found[0][1][-1]:
            break
    assert read < 1000
