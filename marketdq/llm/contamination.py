"""Short test items hidden in long documents, found by MinHash sketches sized to each item."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.llm.text import LOWER, blocks, distinct, shingles, words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22

# Letters in small form; ASCII marks become spaces, so quotes or stray marks do not hide an item.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def plain(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text without ASCII marks, in small letters from A to Z and from À to Þ."""
    out = PLAIN[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    out[capital] += 32
    return out


def text_shingles(texts: pa.Array):
    """Per run of texts: the first row, the shingles in order, and where each text's begin."""
    for first, offsets, data in blocks(texts):
        _, _, owner, hashes = words(offsets, plain(data))
        grams, owner = shingles(hashes, owner, SHINGLE_WORDS)
        yield first, grams, np.searchsorted(owner, np.arange(len(offsets)))


@dataclass
class ItemIndex:
    """Shingle sets of items and, by size class, the sketches that lead to them."""

    ids: list[int]
    sets: list[np.ndarray]
    needed: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    present: np.ndarray


def build_index(ids: list[int], texts: list[str], containment: float = CONTAINMENT) -> ItemIndex:
    """Sketch each item by its smallest shingle hashes.

    Items are partitioned by set size into classes that double. A document that holds the wanted share
    of an item can miss only so many of its shingles, so one more than the largest item of the class
    may miss is the class's sketch size: such a document always meets the sketch.
    """
    sets = [distinct(grams[at[i]:at[i + 1]]) for _, grams, at in text_shingles(pa.array(texts, pa.string()))
            for i in range(len(at) - 1)]
    sizes = np.array([len(s) for s in sets], np.int64)
    needed = np.maximum(np.ceil(containment * sizes - 1e-9), 1).astype(np.int64)
    hashes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    size_class = np.frexp(sizes.astype(float))[1]
    for c in np.unique(size_class[sizes > 0]):
        members = np.flatnonzero((size_class == c) & (sizes > 0))
        sketch = (sizes[members] - needed[members]).max() + 1
        hashes += [sets[i][:sketch] for i in members]
        items += [np.full(min(sketch, sizes[i]), i) for i in members]
    hashes, items = np.concatenate(hashes), np.concatenate(items)
    order = np.argsort(hashes, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return ItemIndex(ids, sets, needed, hashes[order], items[order], present)


def search(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """For each text the items it holds: exact counts of shared shingles confirm every candidate."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for first, grams, at in text_shingles(texts):
        hits = np.flatnonzero(index.present[grams >> np.uint64(64 - FILTER_BITS)])
        left = np.searchsorted(index.hashes, grams[hits], side="left")
        right = np.searchsorted(index.hashes, grams[hits], side="right")
        hits, left, right = hits[right > left], left[right > left], right[right > left]
        found = np.repeat(np.searchsorted(at, hits, side="right") - 1, right - left)
        steps = np.arange(len(found)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
        pairs = np.unique(np.column_stack([found, index.items[np.repeat(left, right - left) + steps]]), axis=0)
        text, own = -1, grams[:0]
        for row, item in pairs.tolist():
            if row != text:
                text, own = row, distinct(grams[at[row]:at[row + 1]])
            shared = int(np.isin(index.sets[item], own, assume_unique=True).sum())
            if shared >= index.needed[item]:
                out[first + row].append({"item_id": index.ids[item], "n_shared": shared,
                                         "n_shingles": len(index.sets[item])})
    return out


def item_indexes(items: DataFrame, containment: float = CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> list[ItemIndex]:
    """Indexes of all items (item_id, text), each of about `block_bytes` of text, so each can be sent to all workers."""
    items = items.select("item_id", "text").where("item_id is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    out = []
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).orderBy("item_id", "text").toPandas()
        out.append(build_index(part.item_id.tolist(), part.text.tolist(), containment))
    return out


def held_items(docs: DataFrame, text: Column, index: ItemIndex) -> Column:
    """The items of one index that each text holds, as an array of item_id, n_shared and n_shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = "array<struct<item_id:bigint,n_shared:bigint,n_shingles:bigint>>"
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64())]))

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(search(texts, shared.value), arrow)

    return find(text)


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Documents and the test items they hold: doc_id, item_id, n_shared, n_shingles and containment.

    A document holds an item when it has at least `containment` of the item's distinct five-word
    shingles, marks and capitals aside. Texts of fewer than five words are one shingle; NULL and
    empty texts hold nothing and are held by nothing. Repeated items count once. Documents are only
    scanned, never shuffled; large item tables are searched for in blocks.
    """
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, n_shingles long")
    for index in item_indexes(items, containment):
        found = docs.select("doc_id", F.explode(held_items(docs, F.col("text"), index)).alias("x"))
        none = none.unionAll(found.select("doc_id", "x.item_id", "x.n_shared", "x.n_shingles"))
    return none.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold none of the items, with all their columns."""
    for index in item_indexes(items, containment):
        docs = docs.where(F.size(held_items(docs, F.col("text"), index)) == 0)
    return docs
