"""Approximate nearest neighbours by inner product, abandoning candidates after part of their dimensions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdq.operators.sizing import materialize

SAMPLE_ROWS = 16_384
# A query first meets one in so many vectors, which shows how near its nearest ones must be.
FIRST_SHARE = 8
PART_ROWS = 4_096
COLUMNS = 32


def usable(vector: Column, width: int | None = None) -> Column:
    """Whether a vector is set, has only finite components, not all zero, and the given length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sized = F.size(vector) > 0 if width is None else F.size(vector) == width
    return F.coalesce(vector.isNotNull() & sized & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Space:
    """Turns inner products into distances, and dimensions into equally telling ones.

    One more coordinate brings all vectors to the length of the longest; then the nearest vector is
    the one with the largest inner product. A random rotation spreads each difference evenly over
    all dimensions, so the first few of them estimate the whole distance.
    """

    def __init__(self, width: int, longest: float, seed: int = 1):
        self.longest = longest
        turn = np.random.default_rng(seed).normal(size=(width + 1, width + 1))
        self.rotation = np.linalg.qr(turn)[0]

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.rotation[:-1]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


def products(a: np.ndarray, b: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows a[at] and b[to]."""
    return np.einsum("ij,ij->i", a[at], b[to])


def centres(rows: np.ndarray, count: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """K-means centres of the sampled rows."""
    found = rows[np.random.default_rng(seed).choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        nearest = distances(rows, found).argmin(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=count)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def scan(queries: np.ndarray, rows: np.ndarray, bound: np.ndarray, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that are not farther apart than the query's bound.

    Distances grow by one block of columns at a time. From the part of a distance seen so far, a test
    decides whether the whole may still be within the bound; if not, the pair is abandoned. `doubt` is
    how many deviations a partial distance may lie above its expected share.
    """
    width = rows.shape[1]
    seen = min(COLUMNS, width)
    allowed = lambda d: bound * (d / width) * (1 + doubt / np.sqrt(d)) ** 2 if d < width else bound
    partial = distances(queries[:, :seen], rows[:, :seen])
    query, row = np.nonzero(partial <= allowed(seen)[:, None])
    so_far = partial[query, row]
    while seen < width and len(query):
        block = slice(seen, min(seen + COLUMNS, width))
        so_far = so_far + ((rows[row, block] - queries[query, block]) ** 2).sum(axis=1)
        seen = block.stop
        keep = so_far <= allowed(seen)[query]
        query, row, so_far = query[keep], row[keep], so_far[keep]
    return query, row


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int | None = None,
            probes: float = 0.75, doubt: float = 0.5) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, found through an index.

    Both tables have vec_id and embedding. Vectors that are NULL or zero, or hold NULL or non-finite
    components, take no part, nor do those whose length is not the usual one. A query's own vec_id is
    left out; repeated rows count once. Equal scores go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision.

    Centres are fitted on at most SAMPLE_ROWS vectors, chosen by hash; every vector is then put in
    the list of its nearest centre. A query looks through the share `probes` of the lists, for vectors
    at least as near as its k + 1 nearest of a small part of the sample. Equal vectors are searched for
    and found as one, with their k + 1 smallest ids, so copies cost nothing. Lists lie one after the other
    in blocks of PART_ROWS vectors, and a query is sent once to each block that holds some of its lists.
    """
    spark = vectors.sparkSession
    typical = (vectors.where(usable(F.col("embedding"))).groupBy(F.size("embedding").alias("n")).count()
               .orderBy(F.desc("count"), "n").first())
    if typical is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = typical.n
    kept = lambda frame: (frame.where(usable(F.col("embedding"), width) & F.col("vec_id").isNotNull())
                          .select("vec_id", "embedding"))
    first_copies = Window.partitionBy("embedding").orderBy("vec_id")
    copies = materialize(kept(vectors).withColumn("n", F.dense_rank().over(first_copies)).where(f"n <= {k + 1}")
                         .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
                         .withColumn("row", F.col("ids")[0]))
    asked = materialize(kept(queries).groupBy("embedding").agg(F.min("vec_id").alias("query")))

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    total, longest = copies.agg(F.count("*"), F.max(norm)).first()
    sample = copies.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("row", "embedding").toPandas()
    space = Space(width, longest)
    sampled = np.stack(sample.embedding).astype(float)
    points = space.rows(sampled)
    found = centres(points, lists or max(1, min(len(points) // 16, int(total ** 0.5))))
    probed = max(1, int(np.ceil(probes * len(found))))
    few = min(len(points), total // FIRST_SHARE)
    shared = spark.sparkContext.broadcast((space, found))
    met = spark.sparkContext.broadcast((sample.row.to_numpy()[:few], sampled[:few], points[:few]))

    def place(frames):
        space, found = shared.value
        for frame in frames:
            if len(frame):
                at = distances(space.rows(np.stack(frame.embedding).astype(float)), found).argmin(axis=1)
                yield frame.assign(list=at)

    listed = materialize(copies.select("row", "embedding").mapInPandas(place, "row long, embedding array<float>, list int"))
    sizes = (listed.groupBy("list").agg(F.count("*").alias("n")).toPandas()
             .set_index("list").reindex(range(len(found)), fill_value=0))
    ends = sizes.n.cumsum().to_numpy()
    starts = np.arange(0, total, PART_ROWS)
    # The first and the last list of each block.
    opening = np.searchsorted(ends, starts, side="right")
    closing = np.searchsorted(ends, np.minimum(starts + PART_ROWS, total) - 1, side="right")

    def aim(frames):
        (space, found), (ids, sampled, points) = shared.value, met.value
        for frame in frames:
            for first in range(0, len(frame), 256):
                some = frame.iloc[first:first + 256]
                vectors = np.stack(some.embedding).astype(float)
                turned = space.queries(vectors)
                slack = 1e-9 * ((turned ** 2).sum(axis=1) + space.longest ** 2)
                bound, firsts = np.full(len(some), np.inf), np.zeros((len(some), 0), int)
                if len(points) > k:
                    away = distances(turned, points)
                    firsts = np.argpartition(away, k, axis=1)[:, :k + 1]
                    bound = np.take_along_axis(away, firsts, axis=1).max(axis=1) + slack
                scores = products(vectors, sampled, np.repeat(np.arange(len(some)), firsts.shape[1]), firsts.ravel())
                far = distances(turned, found)
                reach = np.partition(far, probed - 1, axis=1)[:, probed - 1] + slack
                passed = np.cumsum(np.column_stack([np.zeros(len(some), int), far <= reach[:, None]]), axis=1)
                visits = passed[:, closing + 1] > passed[:, opening]
                yield some.assign(bound=bound, reach=reach, blocks=[np.flatnonzero(v) for v in visits],
                                  rows=list(ids[firsts]), scores=list(scores.reshape(firsts.shape)))

    query_parts = -(-asked.count() // PART_ROWS)
    keys = ["block", "query_part"]
    before = spark.createDataFrame(sizes.assign(before=ends - sizes.n).reset_index(), "list int, n long, before long")
    at = F.col("before") + F.pmod(F.xxhash64("row"), F.col("n"))
    rows = (listed.join(F.broadcast(before.where("n > 0")), "list").withColumn("block", F.floor(at / PART_ROWS).cast("int"))
            .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
            .select(*keys, "list", "row", "embedding"))
    aimed = materialize(asked.mapInPandas(aim, "embedding array<float>, query long, bound double, reach double, "
                                               "blocks array<int>, rows array<long>, scores array<double>"))
    wanted = (aimed.withColumn("query_part", F.pmod(F.xxhash64("query"), F.lit(query_parts)).cast("int"))
              .select(F.explode("blocks").alias("block"), "query_part", "query", "embedding", "bound", "reach"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query": np.zeros(0, int), "row": np.zeros(0, int), "score": np.zeros(0)})
        if not len(queries) or not len(rows):
            return none
        space, found = shared.value
        rows = rows.sort_values("list", ignore_index=True)
        vectors, candidates = (np.stack(f.embedding).astype(float) for f in (queries, rows))
        bounds, reaches, ids = queries.bound.to_numpy(), queries.reach.to_numpy(), rows.row.to_numpy()
        lists, starts = np.unique(rows["list"], return_index=True)
        turned, out = space.rows(candidates), [none]
        for first in range(0, len(queries), 256):
            chosen, bound = vectors[first:first + 256], bounds[first:first + 256]
            aimed, pairs = space.queries(chosen), []
            probing = distances(aimed, found[lists]) <= reaches[first:first + 256, None]
            for asking, start, end in zip(probing.T, starts, [*starts[1:], len(rows)]):
                asking = np.flatnonzero(asking)
                query, row = scan(aimed[asking], turned[start:end], bound[asking], doubt)
                pairs.append((asking[query], start + row))
            query, row = (np.concatenate(p) for p in zip(*pairs))
            scores = products(chosen, candidates, query, row)
            best = np.lexsort((ids[row], -scores, query))
            query, row, scores = query[best], row[best], scores[best]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            top = place <= k
            out.append(pd.DataFrame({"query": queries["query"].to_numpy()[first + query[top]],
                                     "row": ids[row[top]], "score": scores[top]}))
        return pd.concat(out)

    pairs = (wanted.groupBy(*keys).cogroup(rows.groupBy(*keys))
             .applyInPandas(search, "query long, row long, score double"))
    met_first = (aimed.select("query", F.explode(F.arrays_zip("rows", "scores")).alias("x"))
                 .select("query", F.col("x.rows").alias("row"), F.col("x.scores").alias("score")))
    pairs = pairs.union(met_first).groupBy("query", "row").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "row")
    best = pairs.withColumn("n", F.row_number().over(order)).where(f"n <= {k + 1}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (best.join(copies.select("row", "ids"), "row")
              .select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("n", F.row_number().over(order)).where(f"n <= {k + 1}")
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (kept(queries).distinct().withColumnRenamed("vec_id", "query_id")
            .join(asked.join(ranked, "query"), "embedding")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))
