"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Rows are compared by integer inner products of quantised vectors, so scores and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdq.operators.sizing import materialize

SCALE = 256
ANCHOR_BLOCK = 8_192
ROW_BLOCK = 16_384
LONG = 1 << 63


def quantised(vectors: DataFrame) -> DataFrame:
    """Usable rows with their vectors as integers: vec_id, label and code, `floor(256 * x)` of each component.

    Left out are rows whose vec_id, label or vector is NULL, rows with NULL or non-finite components,
    rows whose vectors do not have the usual length, and rows too long for a score to fit a 64-bit
    number. Of rows with the same vec_id, the one with the smallest label and vector stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual.n if usual else 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0)))
    code = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (rows.where(square < float(LONG) * 0.999).groupBy("vec_id").agg(F.min(F.struct("label", code.alias("code"))).alias("row"))
            .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.code"))


class SortedLists:
    """A block of rows with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray):
        self.ids, self.labels, self.codes = ids, labels, codes
        self.exact = codes.astype(float) if np.abs(codes).max(initial=0) < 1 << 20 else None
        self.order = np.argsort(codes, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(codes, self.order, axis=0).astype(float)

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Inner products with the anchor. Doubles hold them exactly while components are small."""
        small = self.exact is not None and np.abs(anchor).max(initial=0) < 1 << 20
        return (self.exact[rows] @ anchor.astype(float)).astype(np.int64) if small else self.codes[rows] @ anchor


def search(lists: SortedLists, anchor: np.ndarray, step: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Rows of the block with their scores, best dimensions' heads first.

    Each round reads further down every list, from its large end where the anchor's component is
    positive and from its small end where it is negative, and scores the rows met for the first time.
    It also yields the threshold: no row still unseen has a higher score. Rounds double in depth.
    Once half of the rows have been met, reading on costs more than scoring the rest at once.
    """
    n = len(lists.ids)
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    weights = anchor.astype(float)
    seen, done, depth = np.zeros(n, bool), 0, min(step, n)
    while done < n:
        met = np.zeros(n, bool)
        met[lists.order[n - depth:n - done, up]] = True
        met[lists.order[done:depth, down]] = True
        if depth == n or 2 * np.count_nonzero(seen | met) > n:
            met[:], depth = True, n
        rows = np.flatnonzero(met & ~seen)
        seen[rows] = True
        done = depth
        if done == n:
            yield rows, lists.scores(anchor, rows), -np.inf
            return
        edge = lists.sorted[n - depth, up] @ weights[up] + lists.sorted[depth - 1, down] @ weights[down]
        slack = 1e-12 * (np.abs(lists.sorted[n - depth, up]) @ weights[up] - np.abs(lists.sorted[depth - 1, down]) @ weights[down])
        yield rows, lists.scores(anchor, rows), edge + slack
        depth = min(2 * depth, n)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of two sets of ids and scores."""
    ids, scores = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    top = best(scores, ids, k)
    return ids[top], scores[top]


def top_in_windows(lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
                   found: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
    """Add the block's allowed rows to the k best ids and scores found in each window of scores.

    The search stops once its threshold is strictly below every window's k-th score, or below the
    window itself. An unseen row could then not even tie.
    """
    for rows, scores, threshold in search(lists, anchor):
        fit = allowed[rows]
        ids, scores = lists.ids[rows[fit]], scores[fit]
        unsettled = False
        for w, (low, high) in enumerate(windows):
            if low > high:
                continue
            least = max(low, found[w][1][-1]) if len(found[w][1]) == k else low
            inside = (scores >= least) & (scores <= high)
            if inside.any():
                found[w] = merged(found[w], (ids[inside], scores[inside]), k)
                least = found[w][1][-1] if len(found[w][1]) == k else low
            unsettled |= threshold >= least
        if not unsettled:
            return


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[SortedLists]:
    held, size = [], 0
    for frame in frames:
        for first in range(0, len(frame), ROW_BLOCK):
            part = frame.iloc[first:first + ROW_BLOCK]
            if size and size + len(part) > ROW_BLOCK:
                yield _lists(held)
                held, size = [], 0
            held.append(part)
            size += len(part)
    if size:
        yield _lists(held)


def _lists(frames: list[pd.DataFrame]) -> SortedLists:
    return SortedLists(*(np.concatenate([f[c].to_numpy() for f in frames]) for c in ("vec_id", "label")),
                       np.stack([c for f in frames for c in f.code]).astype(np.int64))


def _scan(spark: SparkSession, rows: DataFrame, anchors: pd.DataFrame, k: int, same: bool) -> DataFrame:
    """The k best rows for each anchor's windows, per task: anchor, window, vec_id and score.

    `anchors` has vec_id, label, code and windows, and is broadcast. Rows stay where they are.
    """
    shared = spark.sparkContext.broadcast(list(zip(anchors.vec_id, anchors.label, map(np.asarray, anchors.code), anchors.windows)))

    def scan(frames):
        kept = [[NONE] * len(windows) for *_, windows in shared.value]
        for lists in _blocks(frames):
            for (anchor, label, code, windows), found in zip(shared.value, kept):
                allowed = (lists.labels == label) & (lists.ids != anchor) if same else lists.labels != label
                top_in_windows(lists, code, allowed, windows, found, k)
        out = [(a[0], w, i, s) for a, found in zip(shared.value, kept) for w, best_rows in enumerate(found) for i, s in zip(*best_rows)]
        yield pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

    found = rows.mapInPandas(scan, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of each anchor and positive.

    `vectors` has vec_id, label and embedding; `anchor_ids` has the vec_id of the anchors. See
    `quantised` for the rows that take part. An anchor's positives are the `positives` other rows of its label with the highest
    scores. A positive's negatives are the `negatives` highest-scoring rows of other labels whose score is
    `least` to `most` per cent of the positive's. Ties go to smaller ids. A positive without such a
    row is left out, as are anchors without positives; a positive with a negative score has none. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows are read where they lie, in blocks of ROW_BLOCK with one sorted list per dimension, and each
    block is searched by the threshold algorithm. Anchors go to the tasks in broadcasts of about ANCHOR_BLOCK, first to
    find the positives, then with the windows of scores that these open. Each task
    keeps the best rows of each window only. The results of each block of anchors are written before the next starts.
    """
    spark = vectors.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // ROW_BLOCK))
    rows = materialize(quantised(vectors).repartition(tasks, "vec_id"))
    chosen = materialize(rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi"))
    # Ids are distinct, so a hash deals them evenly; a tenth is left free for chance.
    blocks = -(-11 * chosen.count() // (10 * ANCHOR_BLOCK))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        anchors["windows"] = [[(-LONG, LONG)]] * len(anchors)
        near = materialize(_scan(spark, rows, anchors, positives, same=True))
        by_anchor: dict[int, list[tuple[int, int, int]]] = {}
        for r in near.orderBy("anchor_id", "rank").collect():  # at most `positives` rows an anchor
            by_anchor.setdefault(r.anchor_id, []).append((r.rank, r.vec_id, r.score))
        anchors = anchors[anchors.vec_id.isin(by_anchor)]
        # Whole scores s with least * score <= 100 * s <= most * score.
        anchors["windows"] = [[(-(-least * score // 100), most * score // 100) for _, _, score in by_anchor[i]] for i in anchors.vec_id]
        hard = _scan(spark, rows, anchors, negatives, same=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        paired = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
        out = out.unionAll(materialize(hard.join(paired, ["anchor_id", "window"])
                                       .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    return out
