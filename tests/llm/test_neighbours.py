"""Neighbours found through the index against a full comparison, ties and odd vectors included."""

import os

import numpy as np

from marketdq.llm import neighbours


def exact(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for i, v in queries:
        scores = (vectors * np.array(v, float)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out[i] = [int(ids[j]) for j in order]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = exact(rows, [r for r in rows if r[0] % 20 == 0], 20)
    got = found(neighbours.nearest(table, table.where("vec_id % 20 = 0")))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    recall = np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want])
    assert recall >= 0.9, recall


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5)]) for i in range(60)]
    rows = [r for r in rows if any(r[1])] + [(100 + i, [1.0, 2.0, 0.0, 0.0, 9.0]) for i in range(50)]
    odd = [(900, None), (901, [0.0] * 5), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5),
           (904, [float("inf"), 1.0, 1.0, 1.0, 1.0]), (905, []), (906, [1.0]), (None, [1.0] * 5), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, rank string")
    got = found(neighbours.nearest(table, table, k=7, probes=1.0, doubt=50.0))
    assert got == exact(rows, rows, 7)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    pair = found(neighbours.nearest(table.where("vec_id in (100, 101)"), table.where("vec_id = 100")))
    assert pair == {100: [101]}


def test_only_pairs_within_the_bound_are_compared_to_the_end():
    rng = np.random.default_rng(3)
    queries, rows = rng.normal(size=(40, 65)), rng.normal(size=(3000, 65))
    far = neighbours.distances(queries, rows)
    bound = np.sort(far, axis=1)[:, 20] + 1e-6
    assert set(zip(*neighbours.scan(queries, rows, bound, 50.0))) == set(zip(*np.nonzero(far <= bound[:, None])))
    assert len(neighbours.scan(queries, rows, bound, 0.5)[0]) <= 40 * 21


def test_every_query_finds_k_rows_however_early_pairs_are_abandoned(spark):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 64)))],
                                  "vec_id long, embedding array<float>")
    got = found(neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20, doubt=-5.0))
    assert len(got) == 20 and all(len(v) == 20 for v in got.values())
