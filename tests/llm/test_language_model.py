"""Word counts and base scores are exact; pairs make held-out text likelier."""

import math
import os
import re
import zlib
from collections import Counter

import pytest

from marketdq.llm import language_model


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def check(docs, got):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in docs if not held(i) for w in words(t))
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    want = sorted(((str(i), held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total,
                    sum(math.log10((counts[w] + 1) / size) for w in words(t))) for i, t in docs), key=str)
    rows = sorted(((str(r.doc_id), *tuple(r)[1:6]) for r in got), key=str)
    assert [r[:5] for r in rows] == [w[:5] for w in want]
    assert all(math.isclose(r[5], w[5], rel_tol=1e-9) for r, w in zip(rows, want))
    assert all(r.score < 0 for r in got)


def plain_scores(docs):
    """The model's formula with exact counts, each pair rounded down to a power of two."""
    learnt = [words(t) for i, t in docs if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip(t, t[1:]))
    size = sum(single.values()) + len(single) + 1
    weight = language_model.PAIR_WEIGHT

    def probability(before, word):
        own = (single[word] + 1) / size
        if before is None:
            return own
        n = pairs[before, word]
        return weight * 2 ** (n.bit_length() - 1) / single[before] if n else (1 - weight) * own

    return {i: sum(math.log10(probability(a, b)) for a, b in zip([None, *words(t)], words(t))) for i, t in docs}


@pytest.mark.parametrize("head, block_mb", [(language_model.HEAD_WORDS, language_model.BLOCK_MB), (100, 0.25)])
def test_corpus_documents(spark, head, block_mb, monkeypatch):
    monkeypatch.setattr(language_model.score_texts, "__defaults__", (head, block_mb))
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = [(r.doc_id, r.text) for r in table.collect()]
    got = language_model.text_probabilities(table).collect()
    check(docs, got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    # False hits of the filter make a few unknown pairs likelier.
    want = plain_scores(docs)
    off = [abs(r.score - want[r.doc_id]) / r.n_tokens for r in got]
    assert sum(off) / len(off) < 0.02 and sum(r.score for r in got) == pytest.approx(sum(want.values()), rel=0.01)


def test_blocks_hold_every_part_once():
    sizes = {3: (10, 100), 4: (1 << 20, 0), 9: (5, 1 << 20), 4095: (1, 1)}
    edges = language_model.block_edges(sizes, 1)
    assert [e[0] for e in edges[1:]] == [e[1] for e in edges[:-1]] and edges[0][0] == 0 and edges[-1][1] == 4096
    assert len(edges) > 2 and language_model.block_edges({}, 1) == [(0, 4096, 1)]


def test_pairs_seen_once_count(spark):
    first, second = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    learnt = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2)
    docs = [(learnt, "one two three four"), (first, "one two three four"), (second, "three one four two")]
    got = {r.doc_id: r for r in language_model.text_probabilities(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert math.isclose(got[first].base_score, got[second].base_score)
    assert got[first].score > got[second].score + 0.1


def test_odd_texts(spark):
    docs = [(1, "A b c"), (1, "A b c"), (None, "a  b"), (3, None), (4, ""), (5, "q " * 50_000), (9, "\n"), (16, "b c d")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    check(docs, language_model.text_probabilities(frame).collect())
    assert language_model.text_probabilities(frame.limit(0)).count() == 0
