"""Text probability from word pairs whose quantised counts sit in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.llm.quality import in_fold
from marketdq.llm.text import blocks, mix, words
from marketdq.operators.sizing import materialize

HEAD_WORDS = 1 << 18
BLOCK_MB = 128
SEGMENT_BYTES = 1 << 20
BITS_PER_KEY = 12
PROBES = 4
PAIR_WEIGHT = 0.3
# Pairs are kept by the first bits of the hash of their first word, its part.
PARTS = 1 << 12
PART_SHIFT = 52
END = np.uint64(0x5DEECE66D1234567)


def tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of each text followed by one end mark; the texts they belong to; pair hashes.

    A pair is a word, or the end, with the word before it, whose part its hash begins with. The first
    of a text has none: 0.
    """
    _, _, owner, hashes = words(offsets, data)
    n = len(offsets) - 1
    at = np.searchsorted(owner, np.arange(n), side="right")
    hashes, owner = np.insert(hashes, at, END), np.insert(owner, at, np.arange(n))
    pairs = np.zeros(len(hashes), np.uint64)
    both = mix(hashes[:-1] * np.uint64(3) + (hashes[1:] ^ (hashes[1:] >> np.uint64(31)))) | np.uint64(PARTS)
    pairs[1:] = (hashes[:-1] >> np.uint64(PART_SHIFT) << np.uint64(PART_SHIFT)) | (both >> np.uint64(64 - PART_SHIFT))
    pairs[np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))] = 0
    return hashes, owner, pairs


def levels(counts: np.ndarray) -> np.ndarray:
    """A count's level, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(counts.astype(float))[1]


def count_tokens(docs: DataFrame) -> DataFrame:
    """Occurrences of every word and pair in all texts: order (1 or 2), key and n.

    Each task adds up what it reads before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], []), 0

        def flush():
            for order, parts in enumerate(held, 1):
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                for first in range(0, len(keys), 1 << 16):
                    part = keys[first:first + (1 << 16)]
                    yield pa.record_batch({"order": np.full(len(part), order, np.int32), "key": part.view(np.int64),
                                           "n": n[first:first + (1 << 16)]})
                parts.clear()

        for batch in batches:
            for _, offsets, data in blocks(batch.column(0)):
                hashes, _, pairs = tokens(offsets, data)
                held[0].append(hashes)
                held[1].append(pairs[pairs != 0])
                size += len(hashes)
                if size > 4_000_000:
                    yield from flush()
                    size = 0
        if size:
            yield from flush()

    return (docs.select("text").mapInArrow(count, "order int, key long, n long")
            .groupBy("order", "key").agg(F.sum("n").alias("n")))


def positions(keys: np.ndarray, level: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segment that holds a key's bits, and the places of its bits for one level."""
    first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    step = mix(first) | np.uint64(1)
    places = (first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) >> np.uint64(41)
    return (keys >> np.uint64(8)) % np.uint64(segments), places & np.uint64(SEGMENT_BYTES * 8 - 1)


def build_filter(pairs: DataFrame, segments: int) -> np.ndarray:
    """Set the bits of each pair for its level and all lower ones; one task fills one segment at a time."""
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT_BYTES * 8, bool)
        keys, top = rows.key.to_numpy().view(np.uint64), levels(rows.n.to_numpy())
        for level in range(1, top.max() + 1):
            bits[positions(keys[top >= level], level, segments)[1].ravel()] = True
        return pd.DataFrame({"segment": [rows.segment.iloc[0]], "bits": [np.packbits(bits).tobytes()]})

    segment = F.pmod(F.shiftrightunsigned("key", 8), F.lit(segments))
    parts = materialize(pairs.select("key", "n", segment.alias("segment")).groupBy("segment")
                        .applyInPandas(fill, "segment long, bits binary"))
    out = np.zeros((segments, SEGMENT_BYTES), np.uint8)
    for part in parts.toLocalIterator():  # written first, so that the driver takes in one file at a time
        out[part.segment] = np.frombuffer(part.bits, np.uint8)
    return out


@dataclass
class Block:
    """All that was counted after the words of some parts: the filter of pairs, and how often each first word occurs.

    Words that occur once are left out. As most do, this keeps blocks small; a word not found counts as one of them.
    """

    first: int
    last: int
    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts: a pair's level is found by probing level after level until a bit is missing.

        The least count of the level is taken, so the pairs after a word never add up to more than its own count.
        """
        found, left, level = np.zeros(len(keys)), np.flatnonzero(keys), 1
        while len(left):
            segment, places = positions(keys[left], level, len(self.pairs))
            hit = np.ones(len(left), bool)
            for k in range(PROBES):
                byte = self.pairs[segment, places[:, k] >> np.uint64(3)]
                hit &= (byte >> (7 - (places[:, k] & np.uint64(7))).astype(np.uint8)) & 1 == 1
            left = left[hit]
            found[left] = 2.0 ** (level - 1)
            level += 1
        return found


def look_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The counts of the wanted keys, 0 for those not among the sorted `keys`."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(float)


def word_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of words, packed in the tasks so that the driver holds plain arrays only."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(2))
            yield pa.record_batch({"keys": [keys.astype(np.int64).tobytes()], "n": [n.astype(np.int64).tobytes()]})

    packed = rows.select("key", "n").mapInArrow(pack, "keys binary, n binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in packed), np.uint64)
    counts = np.frombuffer(b"".join(r["n"] for r in packed), np.int64)
    order = np.argsort(keys)
    return keys[order], counts[order]


def block_edges(sizes: dict[int, tuple[int, int]], block_mb: int) -> list[tuple[int, int, int]]:
    """Cut the parts into runs of at most `block_mb`, with the filter segments that each needs.

    `sizes` gives the number of words and of filter entries of each part. A part that is larger is a run of its own.
    """
    edges, first, words, entries = [], 0, 0, 0
    size = lambda w, e: 16 * w + e * BITS_PER_KEY / 8
    segments = lambda e: int(e * BITS_PER_KEY // (SEGMENT_BYTES * 8)) + 1
    for part in range(PARTS):
        w, e = sizes.get(part, (0, 0))
        if part > first and size(words + w, entries + e) > block_mb * (1 << 20):
            edges.append((first, part, segments(entries)))
            first, words, entries = part, 0, 0
        words, entries = words + w, entries + e
    return [*edges, (first, PARTS, segments(entries))]


def model_blocks(counts: DataFrame, block_mb: int = BLOCK_MB) -> Iterator[Block]:
    """The counts of all training text in blocks of bounded size, as many as they need, one at a time."""
    part = F.shiftrightunsigned("key", PART_SHIFT)
    entries = F.when(F.col("order") == 2, F.floor(F.log2("n") + 1e-9) + 1)
    sizes = counts.groupBy(part.alias("part")).agg(F.count_if(F.expr("order = 1 and n > 1")).alias("words"), F.coalesce(F.sum(entries), F.lit(0)).alias("entries"))
    for first, last, segments in block_edges({r.part: (r.words, r.entries) for r in sizes.collect()}, block_mb):
        own = counts.where((part >= first) & (part < last))
        yield Block(first, last, *word_counts(own.where("order = 1 and n > 1")), build_filter(own.where("order = 2"), segments))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most `most` words with their counts, the most frequent ones."""
    level = F.floor(F.log2("n") + 1e-9)
    words = counts.where("order = 1")
    held, least = 0, 1 << 62
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        held += row["count"]
        if held > most:
            break
        least = 1 << row.level
    return word_counts(words.where(F.col("n") >= least))


def score_texts(docs: DataFrame, counts: DataFrame, head_words: int = HEAD_WORDS, block_mb: int = BLOCK_MB) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score.

    A word's own probability is (c + 1) / (N + V + 1). After another word, the model gives PAIR_WEIGHT times the share of the pair among all that followed that word, if the filter knows the pair, and
    else 1 - PAIR_WEIGHT times the word's own probability. So the probabilities after each word add up to at most 1, but for
    the filter's rare false hits.

    The blocks of the model are broadcast and probed one after the other. Each token belongs to the block of the
    word before it, so the blocks' sums add up to the score, however many there are. The counts of the
    `head_words` most frequent words are broadcast too; those of others are joined, with the same result.
    """
    spark = docs.sparkSession
    total, distinct = counts.where("order = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1
    head = spark.sparkContext.broadcast(frequent_words(counts, head_words))
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))

    def scorer(shared):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                for first, offsets, data in blocks(batch.column(1)):
                    n = len(offsets) - 1
                    hashes, owner, pairs = tokens(offsets, data)
                    part = pairs >> np.uint64(PART_SHIFT)
                    # The first token of a text has no word before it and counts in the first block.
                    mine = np.where(pairs == 0, block.first == 0, (part >= block.first) & (part < block.last))
                    before = np.maximum(look_up(block.words, block.counts, np.append(np.uint64(0), hashes[:-1])[mine]), 1)
                    hashes, owner, pairs = hashes[mine], owner[mine], pairs[mine]
                    share = np.minimum(block.pair_counts(pairs), before) / before
                    count = look_up(*head.value, hashes)
                    known, paired = count > 0, share > 0
                    own = np.where(known, np.log10((count + 1) / size), 0)
                    left = np.where(pairs != 0, np.log10(1 - PAIR_WEIGHT), 0)
                    mixed = np.where(paired, np.log10(PAIR_WEIGHT * np.where(paired, share, 1)), left + own)
                    rare = np.flatnonzero(~known)
                    cuts = np.searchsorted(owner[rare], np.arange(n + 1)).astype(np.int32)
                    waiting = lambda x: pa.ListArray.from_arrays(pa.array(cuts), pa.array(x))
                    sums = lambda x: np.bincount(owner, weights=x, minlength=n)
                    yield pa.record_batch({
                        "doc_id": batch.column(0).slice(first, n), "digest": batch.column(2).slice(first, n),
                        "n_tokens": np.bincount(owner, minlength=n), "known": sums(known).astype(np.int64),
                        "base": sums(own), "mixed": sums(mixed),
                        "rare": waiting(hashes[rare].view(np.int64)), "alone": waiting(~paired[rare])})
        return score

    schema = f"doc_id {kind}, digest long, n_tokens long, known long, base double, mixed double, rare array<long>, alone array<boolean>"
    parts = []
    for block in model_blocks(counts, block_mb):
        shared = spark.sparkContext.broadcast(block)
        parts.append(materialize(texts.mapInArrow(scorer(shared), schema).withColumn("row", F.monotonically_increasing_id())
                                 .withColumn("block", F.lit(len(parts)))))
        shared.destroy()
    scored = reduce(DataFrame.unionAll, parts)
    waiting = scored.select("block", "row", F.explode(F.arrays_zip("rare", "alone")).alias("x"))
    c = F.coalesce("n", F.lit(0))
    log = F.log10((c + 1) / F.lit(float(size)))
    later = (waiting.select("block", "row", F.col("x.rare").alias("key"), "x.alone")
             .join(counts.where("order = 1").select("key", "n"), "key", "left")
             .groupBy("block", "row").agg(F.sum((c > 0).cast("long")).alias("more_known"), F.sum(log).alias("more_base"),
                                          F.sum(F.when(F.col("alone"), log)).alias("more_mixed")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    whole = scored.join(later, ["block", "row"], "left").select(
        "doc_id", "digest", "block", "n_tokens", add("known", "more_known").alias("n_known"),
        add("base", "more_base").alias("base_score"), add("mixed", "more_mixed").alias("score"))
    sums = ("n_tokens", "n_known", "base_score", "score")
    if len(parts) > 1:
        # Rows with the same id and text have the same sums, so they are added up together and shared out again.
        copies = F.count_if(F.col("block") == 0)
        whole = (whole.groupBy("doc_id", "digest").agg(copies.alias("copies"), *[(F.sum(c) / copies).alias(c) for c in sums])
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    return whole.select("doc_id", *[F.round(c).cast("long").alias(c) for c in sums[:2]], F.lit(total).cast("long").alias("train_tokens"), *sums[2:])


def text_probabilities(docs: DataFrame) -> DataFrame:
    """Learn from all documents outside a held-out seventh of the ids, and score every document.

    NULL and empty texts consist of the end mark alone. Without training text every word is unknown.
    """
    held = in_fold(F.col("doc_id"), 7, 2)
    counts = materialize(count_tokens(docs.where(~held)))
    scored = score_texts(docs, counts)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
