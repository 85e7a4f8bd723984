"""Removal of long byte strings that occur more than once, found by sorting suffixes.

Sorting every suffix of a corpus would move each byte hundreds of times. So suffixes are first sieved: a
string of `length` bytes is named after the lowest hash among its leading grams, its anchor, and any other
occurrence has the same anchor. Only strings whose anchors recur can recur, and strings around one
anchor are settled together where all of them recur as one longer string. What is left is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.llm.text import BYTE_CODES, blocks, mix, powers
from marketdq.operators.sizing import join_small, materialize

LENGTH = 400
GRAM = 32
TOKENS = 2
PLACE_BITS = np.uint64(30)


class Strings:
    """Hashes of any substring of a run of texts, from one pass of sums over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + np.uint64(1))


def zones(offsets: np.ndarray, data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts with one anchor: text, first and last start, and hashes of core and whole.

    The core is what all strings of the run share from the anchor on; the whole spans all of them.
    """
    strings, reach, n = Strings(data), length // 2, len(data)
    grams = strings.hashes(np.arange(max(n - GRAM + 1, 0)), np.arange(GRAM, n + 1)) if n >= GRAM else np.zeros(0, np.uint64)
    lowest = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < reach and len(lowest) > width:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
        width += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.arange(max(n - length + 1, 0))
    starts = starts[owner[starts] == owner[starts + length - 1]] if len(starts) else starts
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "low", "high", "core", "whole")}
    anchor = (lowest[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = owner[starts]
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    low, high = starts[np.append(0, change + 1)], starts[np.append(change, len(starts) - 1)]
    anchor, text = anchor[np.append(0, change + 1)], text[np.append(0, change + 1)]
    shape = ((anchor - low) * length + high - low).astype(np.uint64)
    return {"text": text, "low": low - offsets[text], "high": high - offsets[text],
            "core": strings.hashes(anchor, anchor + length - reach).view(np.int64),
            "whole": mix(strings.hashes(low, high + length) + shape).view(np.int64)}


def multikey_sort(keys: np.ndarray) -> np.ndarray:
    """Order of rows by their first key, then, only among equal rows, by the next, and so on."""
    order = np.argsort(keys[:, 0], kind="quicksort")
    for k in range(1, keys.shape[1]):
        same = (keys[order[1:], :k] == keys[order[:-1], :k]).all(axis=1)
        group = np.append(0, np.cumsum(~same))
        tied = np.flatnonzero(np.append(False, same) | np.append(same, False))
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((keys[order[tied], k], group[tied]))]
    return order


def sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The string starts (doc, low) within the asked ranges of `texts` whose string recurs among them.

    `texts` has doc, text and ranges, an array of (low, high). A suffix is a row of tokens, hashes of
    equal parts of its first `length` bytes. Spark samples splitters and range-partitions the suffixes by leading
    tokens; each bucket is sorted by multikey quicksort and neighbours are compared. The document
    breaks ties, so a very common string spans buckets; their outermost suffixes are compared afterwards.
    """
    part = length // TOKENS

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ranges = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for first, offsets, data in blocks(batch.column(1)):
                strings = Strings(data)
                for i in range(len(offsets) - 1):
                    low = np.concatenate([np.arange(r["low"], r["high"] + 1) for r in ranges[first + i]])
                    at = low + offsets[i]
                    columns = {f"t{k}": strings.hashes(at + k * part, at + (k + 1) * part if k < TOKENS - 1 else at + length)
                               .view(np.int64) for k in range(TOKENS)}
                    yield pa.record_batch({**columns, "doc": np.full(len(low), docs[first + i]), "low": low.astype(np.int32)})

    tokens = [f"t{k}" for k in range(TOKENS)]
    kind = ", ".join(f"{t} long" for t in tokens)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        held = pa.Table.from_batches(parts)
        keys = np.column_stack([held[t].to_numpy() for t in tokens])
        order = multikey_sort(keys)
        keys, docs, low = keys[order], held["doc"].to_numpy()[order], held["low"].to_numpy()[order]
        same = (keys[1:] == keys[:-1]).all(axis=1)
        repeated = np.append(False, same) | np.append(same, False)
        outer = np.zeros(len(keys), bool)
        outer[[0, -1]] = True
        chosen = repeated | outer
        # Only the outermost suffixes are compared again, so the others go without their tokens.
        inner = ~outer[chosen]
        yield pa.record_batch({**{t: pa.array(keys[chosen, k], mask=inner) for k, t in enumerate(tokens)}, "doc": docs[chosen],
                               "low": low[chosen], "repeated": repeated[chosen], "outer": outer[chosen]})

    found = materialize(texts.select("doc", "text", "ranges").mapInArrow(suffixes, f"{kind}, doc long, low int")
                        .repartitionByRange(*tokens, "doc", "low")
                        .mapInArrow(compare, f"{kind}, doc long, low int, repeated boolean, outer boolean"))
    outer = found.where("outer")
    across = outer.groupBy(*tokens).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return (found.where("repeated").select("doc", "low")
            .unionAll(outer.where("not repeated").join(across, tokens).select("doc", "low")))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts anywhere else.

    `docs` has doc_id and text. Strings are judged on the input as it is, overlapping ones included, and
    never span documents; a repeated row is a document of its own. NULL texts count as empty. Returns
    doc_id, n_bytes, spans (first byte and end of each removed run) and kept, the remaining bytes.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in blocks(batch.column(1)):
                found = zones(offsets, data, length)
                yield pa.record_batch({"doc": ids[first + found["text"]], "low": found["low"].astype(np.int32),
                                       "high": found["high"].astype(np.int32), "core": found["core"], "whole": found["whole"]})

    zoned = materialize(docs.where(F.octet_length("text") >= length).select("doc", "text")
                        .mapInArrow(anchors, "doc long, low int, high int, core long, whole long"))
    cores = (zoned.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("x"), F.max("whole").alias("y"))
             .where("n > 1").select("core", (F.col("x") != F.col("y")).alias("mixed")))
    recurring = materialize(zoned.join(cores, "core"))
    wholes = (recurring.where("mixed").groupBy("whole")
              .agg(F.count("*").alias("n"), F.min(F.struct("doc", "low", "high")).alias("first")))
    wholes = materialize(wholes)
    settled = (recurring.where("not mixed").select("doc", "low", "high")
               .unionAll(recurring.where("mixed").join(wholes.where("n > 1").select("whole"), "whole").select("doc", "low", "high")))
    ranges = wholes.groupBy("first.doc").agg(F.collect_list(F.struct("first.low", "first.high")).alias("ranges"))
    asked = join_small(docs.select("doc", "text"), ranges, on=["doc"], how="inner")
    single = sorted_repeats(asked, length).select("doc", "low", F.col("low").alias("high"))
    covered = settled.unionAll(single).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("covered"))

    kind = pa.struct([("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    @F.arrow_udf("struct<spans:array<struct<first:bigint,end:bigint>>,kept:binary>")
    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(texts.cast(pa.binary()), covered):
            data = np.frombuffer(text.as_py(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            if ranges.is_valid:
                pairs = ranges.values.flatten()
                np.add.at(gone, pairs[0].to_numpy(), 1)
                np.add.at(gone, pairs[1].to_numpy() + length, -1)
            gone = gone.cumsum()[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            out.append({"spans": [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], "kept": data[~gone].tobytes()})
        return pa.array(out, kind)

    return (docs.join(covered, "doc", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                     cut("text", "covered").alias("x")).select("doc_id", "n_bytes", "x.*"))


def passage_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what remains."""
    found = repeated_passages(docs, length)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
