"""Bytes under repeated strings equal those found by comparing every string."""

import hashlib
import os
import random
from collections import Counter

from marketdq.llm import passages


def expected(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (i, _), t in zip(docs, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def check(spark, docs, length):
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, doc int")
    got = sorted(map(tuple, passages.passage_digests(frame, length).collect()), key=str)
    assert got == expected(docs, length)
    return sum(r[2] for r in got)


def test_corpus_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    assert check(spark, [(r.doc_id, r.text) for r in table.collect()], 400) > 0


def test_pasted_passages_and_odd_texts(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    pool = [word(n) for n in (100, 119, 130, 150, 260, 400)]
    docs = [(i, "".join(rng.choice(pool)[rng.randrange(9):] + word(rng.randrange(30)) for _ in range(5))) for i in range(70)]
    docs += [(90, None), (91, ""), (92, "a" * 119), (93, "z" * 120), (94, "y" * 121), (95, "ab" * 500), (None, pool[4]), (3, docs[3][1]), docs[5]]
    assert check(spark, docs, 120) > 0
    assert check(spark, [], 120) == 0
