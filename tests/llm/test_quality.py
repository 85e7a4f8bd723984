"""Trees learn from labels, judge held-out texts well, and take odd texts."""

import os

import numpy as np
import pyarrow as pa

from marketdq.llm import quality


def test_flat_trees_equal_a_walk():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 5))
    model = quality.boost(rows, (rows[:, 1] + rows[:, 3] > 0.2).astype(float), trees=20, depth=3)
    for row, got in zip(rows[:50], model.scores(rows)):
        total = model.base
        for t in range(20):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[model.feature[t, node]] > model.threshold[t, node])
            total += model.leaf[t, node - 7]
        assert abs(got - 1 / (1 + np.exp(-total))) < 1e-12


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_documents(docs, labels)
    assert scored.count() == docs.count()
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = held[held.quality == 1], held[held.quality == 0]
    assert (good.predicted == 1).mean() > 0.99 and (bad.predicted == 0).mean() > 0.9


def test_odd_texts_and_labels(spark):
    rows = [(1, "", 1), (2, None, 2), (None, "x", 3), (4, "a " * 50_000, 4), (4, "%%% " * 9, 5), (5, "\n\n", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (9, 1), (None, 1), (2, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        got = quality.score_documents(docs, marks).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    assert quality.text_statistics(pa.array([], pa.string())).shape == (0, quality.N_STATISTICS)
    assert quality.text_statistics(pa.array(["a"])).shape == (1, quality.N_STATISTICS)
