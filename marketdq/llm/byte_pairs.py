"""Byte-level byte-pair encoding and decoding of whole texts with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's White_Space characters, which \s means in the pattern above.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the pattern goes on from another character to white space, so texts can be cut there.
CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
LONG_SPACE = re.compile(f"[{WHITE}]{{10000,}}")
PIECE_LENGTH = 50_000
SLICE_BYTES = 1 << 20


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text where no match of the pattern can span; True marks a piece that is one match.

    A long run of white space is one match but for its last character, which may belong to the
    next word. Such runs are pieces of their own, as matching them takes the pattern engine too deep.
    """
    at, end = 0, len(text)
    while at < end:
        space = LONG_SPACE.search(text, at)
        stop = space.start() if space else end
        while at < stop:
            cut = CUT.search(text, at + PIECE_LENGTH, stop) if stop - at > PIECE_LENGTH else None
            yield text[at:cut.start() if cut else stop], False
            at = cut.start() if cut else stop
        if space:
            at = space.end() - (space.end() < end)
            yield text[stop:at], True


class Encoder:
    """Token ids of whole texts and the bytes behind token ids."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        if not text or len(text) <= PIECE_LENGTH:
            return np.array(self.tokens.encode_ordinary(text or ""), np.int32)
        single = self.tokens._core_bpe.encode_single_piece
        parts = (single(piece.encode()) if whole else self.tokens.encode_ordinary(piece)
                 for piece, whole in pieces(text))
        return np.concatenate([np.array(ids, np.int32) for ids in parts])

    def decode(self, ids: np.ndarray | None) -> bytes:
        return b"" if ids is None else self.tokens.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: one base64 token and its rank per line, some hundred thousand at most."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_column(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Token ids of a text column; NULL and empty texts give an empty array.

    The rank file is read where the job starts and sent to the workers, which need no copy of it.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(ranks.value).encode)

    # Declared so that the planner computes the ids once, however many later columns read them.
    return encode.asNondeterministic()(text)


def decode_column(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; NULL gives none. Unknown ids raise an error."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        return tokens.map(encoder(ranks.value).decode)

    return decode(ids)


def encode_texts(docs: DataFrame, rank_file: str | None = None, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as column `ids`, replacing one of that name."""
    return docs.withColumn(ids, encode_column(docs.sparkSession, F.col(text), rank_file or default_ranks()))


def decode_tokens(frame: DataFrame, rank_file: str | None = None, ids: str = "token_ids",
                  decoded: str = "decoded") -> DataFrame:
    """Add the exact bytes behind each row's token ids as column `decoded`, replacing one of that name."""
    return frame.withColumn(decoded, decode_column(frame.sparkSession, F.col(ids), rank_file or default_ranks()))


def code_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add token_ids, the token ids of each whole text, and decoded, the bytes that these stand for.

    One worker does both with one encoder, so a task holds the rank table once. Rows leave it in runs of about
    SLICE_BYTES of text, so it never holds the ids of a whole batch.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_ranks()))
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            run = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
            for first, end in zip(edges, edges[1:]):
                rows = batch.slice(first, end - first)
                ids = [coder.encode(text.as_py()) for text in rows.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                coded = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                decoded = pa.array([coder.decode(i) for i in ids], pa.binary())
                yield pa.record_batch([*rows.columns, coded, decoded], names=[*kept, "token_ids", "decoded"])

    schema = T.StructType([*docs.select(kept).schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return docs.select(kept).mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the decoded bytes."""
    return code_texts(docs.select("doc_id", "text"), rank_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
