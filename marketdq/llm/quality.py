"""Text quality by histogram gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.llm.text import LOWER, blocks, shingles, words

TRAINING_ROWS = 20_000

# Kinds of bytes: 0 lower-case letter, 1 capital, 2 digit, 3 space, 4 line end, 5 sentence mark,
# 6 other ASCII mark, 7 part of a character beyond ASCII.
KIND = np.full(256, 6, np.int64)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 7
KIND[[32, 9]], KIND[[10, 13]], KIND[[ord(c) for c in ".,;:'\"?!-"]] = 3, 4, 5
KINDS = 8
N_STATISTICS = KINDS + 12


def repeated(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each text's values that occurred in it before."""
    out = np.zeros(len(starts) - 1)
    for i in range(len(out)):
        part = values[starts[i]:starts[i + 1]]
        if len(part) > 1:
            part = np.sort(part)
            out[i] = (part[1:] == part[:-1]).mean()
    return out


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: its make-up by kind of byte, word lengths and repetition."""
    parts = []
    for _, offsets, data in blocks(texts):
        n = len(offsets) - 1
        size = np.diff(offsets)
        owner = np.repeat(np.arange(n), size)
        kinds = np.bincount(owner * KINDS + KIND[data], minlength=n * KINDS).reshape(n, KINDS)
        starts, ends, word_owner, hashes = words(offsets, data)
        length = ends - starts
        count = np.bincount(word_owner, minlength=n)
        total = np.maximum(count, 1)
        per_word = lambda x: np.bincount(word_owner, weights=x, minlength=n) / total
        at = np.append(0, np.cumsum(count))
        grams, gram_owner = shingles(hashes, word_owner, 5)
        capital = lambda i: LOWER[data[i]] != data[i]
        parts.append(np.column_stack([
            kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count), per_word(length),
            np.sqrt(np.maximum(per_word(length * length) - per_word(length) ** 2, 0)),
            per_word(length <= 3), per_word(length == 1), per_word(KIND[data[ends - 1]] == 6),
            per_word(capital(starts)), per_word(capital(starts) & capital(ends - 1)),
            per_word(KIND[data[ends - 1]] == 5), repeated(hashes, at),
            repeated(grams, np.searchsorted(gram_owner, np.arange(n + 1)))]))
    return np.concatenate(parts) if parts else np.zeros((0, N_STATISTICS))


@dataclass
class Trees:
    """Boosted trees of one depth as arrays: row t is tree t, node i's children are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows go down all trees together, one level at a time."""
        out = np.empty(len(rows))
        trees = np.arange(len(self.feature))
        for first in range(0, len(rows), 2048):
            part = rows[first:first + 2048]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(int(np.log2(self.leaf.shape[1]))):
                value = np.take_along_axis(part, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.threshold[trees, node])
            total = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
            out[first:first + 2048] = 1 / (1 + np.exp(-total))
        return out


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          bins: int = 48, penalty: float = 2.0) -> Trees:
    """Fit trees to the logistic loss, splitting on histograms of at most `bins` bins per statistic."""
    n, width = rows.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (labels.sum() + 1) / (n + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)])
    total = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, size = 2 ** level - 1, 2 ** level
            best = np.full(size, 1e-6)
            for f in range(width):
                key = (node - first) * bins + binned[:, f]
                g = np.bincount(key, slope, size * bins).reshape(size, bins).cumsum(1)
                h = np.bincount(key, curve, size * bins).reshape(size, bins).cumsum(1)
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty)
                        - whole_g ** 2 / (whole_h + penalty))[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(size), cut] > best)
                best[better] = gain[better, cut[better]]
                model.feature[t, first + better] = f
                model.threshold[t, first + better] = edges[f][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, curve, leaves)
        model.leaf[t] = rate * g / (h + penalty)
        total += model.leaf[t, leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to `labels` (doc_id, quality) of `docs` (doc_id, text).

    At most `max_rows` labelled documents are used, those whose doc_id hashes lowest. Only their
    statistics reach the driver. Rows without id or label are left out; without any labels the
    model says one half. Documents that share an id count once.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", statistics("text").alias("statistics"))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("statistics").alias("statistics"))
             .orderBy("doc_id").toPandas())
    rows = np.stack(found.statistics) if len(found) else np.zeros((0, N_STATISTICS))
    return boost(rows, found.quality.to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Score whole texts from 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_statistics(texts)))

    return score(text)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, falls into the fold; a NULL id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with trees fitted to the labels outside a held-out fifth of the ids."""
    model = fit_quality(docs, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
