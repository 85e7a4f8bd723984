"""Encoding equals tiktoken on every text, long ones included, and decoding gives the bytes back."""

import hashlib
import os

import pytest

from marketdq.llm import byte_pairs


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.encoder(byte_pairs.read_ranks(byte_pairs.default_ranks()))


ODD = ["", " ", "a\t b\xa0 c\r\n\r\n  d'll 's", "\x1c! \x85 x　y  z", "é \n\n 漢字 🙂", "1234567 %%% !!",
       "word  " * 30_000, "x" * 120_000, ("ab" + " " * 12_000) * 6, " " * 70_000 + "end", "end" + "\n " * 40_000]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_long_texts_are_cut_without_a_trace(encoder, text):
    ids = encoder.encode(text)
    assert ids.tolist() == encoder.tokens.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_white_space_run_beyond_the_pattern_engine(encoder):
    text = "a" + " " * 2_000_000 + "b"
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_digests_of_rows(spark):
    rows = [(1, "one two"), (2, None), (2, ""), (None, "é"), (1, "one two")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, byte_pairs.round_trip_digests(docs).collect()), key=str)
    encoder = byte_pairs.encoder(byte_pairs.read_ranks(byte_pairs.default_ranks()))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for i, t in rows:
        ids = encoder.tokens.encode_ordinary(t or "")
        want.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode())))
    assert got == sorted(want, key=str)


def test_separate_encoding_and_decoding(spark):
    docs = spark.createDataFrame([(1, "one  twö"), (2, None), (3, "x" * 3_000_000), (4, ""), (5, "end")], "doc_id long, text string")
    steps = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs)).select("doc_id", "token_ids", "decoded")
    assert steps.collect() == byte_pairs.code_texts(docs).select(steps.columns).collect()


def test_empty_table(spark):
    assert byte_pairs.round_trip_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_encoder_runs_once_per_text(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = byte_pairs.round_trip_digests(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(") == 1 and plan.count("MapInArrow") == 1
