"""Groups of near copies, found by branching documents along minwise shingles.

Each of several independent trees puts a document on the path of its minwise shingles: the one that
hashes lowest under the tree's first hash function, then the second, and so on. Similar documents
choose the same shingle with a chance that equals their similarity. Nodes with many documents branch
further, small ones are compared exhaustively, and many trees make a miss unlikely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.llm.components import connected_components
from marketdq.llm.text import mix, shingle_sets
from marketdq.operators.sizing import join_small, materialize

TREES, DEPTH = 10, 4
# Nodes branch until they have at most so many documents; those that cannot are compared in parts.
NODE_ROWS, LAST_ROWS = 128, 1024
# Full sets are compared in parts of at most so many documents and about so many shingles.
PART_ROWS, PART_SHINGLES = 256, 1 << 21
COLUMNS = 4096
# A pair at the threshold shares fewer than half of its minwise shingles about once in a million.
LEAST_AGREEMENT = 0.5
FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, and its minwise shingles, tree by tree."""
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("minwise", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,minwise:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for own in shingle_sets(texts, size):
            lowest = None
            if len(own):
                lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
                for first in range(0, len(own), 4096):
                    np.minimum(lowest, (own[first:first + 4096, None] * FACTORS).min(axis=0), out=lowest)
                lowest = lowest.view(np.int64)
            digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
            rows.append({"n_shingles": len(own), "digest": digest, "minwise": lowest})
        return pa.array(rows, kind)

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def agreement(a: str, b: str):
    """Share of minwise shingles that two sketches have in common, an estimate of similarity."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda s, x: s + x) / F.lit(float(TREES * DEPTH))


def texts_of(digests: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """digest and text of one document for each of the given set digests.

    An id used for several texts fetches them all, so the digest of each text's own set must be compared.
    """
    wanted = digests.join(classes.select("digest", "doc_id"), "digest")
    return join_small(docs.select("doc_id", "text"), wanted, on=["doc_id"], how="inner").select("digest", "text")


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of set digests whose full shingle sets are similar enough."""
    ends = pairs.select(F.col("a").alias("digest")).unionAll(pairs.select(F.col("b").alias("digest"))).distinct()
    texts = materialize(texts_of(ends, classes, docs))

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array, text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        out = []
        for x, y, p, q in zip(shingle_sets(text_a, size), shingle_sets(text_b, size), a.to_pylist(), b.to_pylist()):
            right = set_digest(x) == p and set_digest(y) == q
            shared = len(np.intersect1d(x, y, assume_unique=True)) if right else 0
            out.append(right and 100 * shared >= round(100 * similarity) * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    side = lambda name: texts.select(F.col("digest").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(similar("a", "b", "text_a", "text_b")).select("a", "b").distinct())


def joining_links(linked: Callable[[int, np.ndarray], np.ndarray], label: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same items as all links do, fewer than there are items.

    `linked` picks, from the given later items, those linked with an item. Items of one `label` are
    joined from the start, and joined ones are not asked for again.
    """
    label, out = label.copy(), []
    for i in range(len(label)):
        others = linked(i, i + 1 + np.flatnonzero(label[i + 1:] != label[i]))
        if len(others):
            labels, at = np.unique(label[others], return_index=True)
            out += [(i, j) for j in others[at].tolist()]
            label[np.isin(label, labels)] = label[i]
    return out


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of `left` has in common with each of `right`, both given by number."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])) - 1
    common = np.bincount(column) > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    total, width = np.zeros((len(left), len(right)), np.int64), min(COLUMNS, int(common.sum()))
    for first in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - first] = 1
        total += (held[left] @ held[right].T).astype(np.int64)
    return total


def in_parts(rows: DataFrame) -> DataFrame:
    """Deal rows over the `parts` of their group, once for each pair of parts (low, high) they are in."""
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    return (rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("other", "parts"))


def links_between_groups(near: DataFrame, members: DataFrame, classes: DataFrame, docs: DataFrame,
                         size: int, similarity: float) -> DataFrame:
    """Links (a, b) that join all groups with similar full sets, given the pairs `near` that lead to them.

    What `near` connects is one neighbourhood. Its full sets meet part by part, every pair is compared
    there, and only links that join two groups leave the task.
    """
    hoods = connected_components(near).select(F.col("node").alias("digest"), F.col("component").alias("hood"))
    placed = materialize(hoods.join(members.select("digest", "component", "n_shingles"), "digest"))
    parts = (placed.groupBy("hood").agg(F.greatest(F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("n_shingles") / PART_SHINGLES))
                                        .cast("int").alias("parts")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, texts in ((batch.column(0).slice(at, PART_ROWS), batch.column(1).slice(at, PART_ROWS))
                               for batch in batches for at in range(0, len(batch), PART_ROWS)):
            own = [(digest, found.tobytes()) for digest, found in zip(digests.to_pylist(), shingle_sets(texts, size))
                   if set_digest(found) == digest]
            yield pa.record_batch({"digest": pa.array([digest for digest, _ in own], pa.binary()),
                                   "shingles": pa.array([shingles for _, shingles in own], pa.binary())})

    sets = (texts_of(placed.select("digest"), classes, docs).mapInArrow(full_sets, "digest binary, shingles binary")
            .join(placed.join(parts, "hood").drop("n_shingles"), "digest"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.to_pandas().drop_duplicates("digest")
        rows = rows.sort_values("part", key=lambda part: part != rows.low)
        own = [np.frombuffer(x, np.uint64) for x in rows.shingles]
        digest, n = rows.digest.to_numpy(), np.array(list(map(len, own)))
        left, right = np.flatnonzero(rows.part == rows.low), np.flatnonzero(rows.part == rows.high)
        shared = shared_shingles(own, left, right)
        similar = 100 * shared >= round(100 * similarity) * (n[left][:, None] + n[right] - shared)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            if i >= len(left) or not len(right):
                return others[:0]
            others = others[others >= right[0]]
            return others[similar[i, others - right[0]]]

        links = joining_links(linked, pd.factorize(rows.component)[0])
        return pa.table({"a": pa.array([digest[i] for i, _ in links], pa.binary()),
                         "b": pa.array([digest[j] for _, j in links], pa.binary())})

    return in_parts(sets).groupBy("hood", "low", "high").applyInArrow(compare, "a binary, b binary")


def branch(members: DataFrame) -> DataFrame:
    """Connect sketches from different groups that meet in a node of some tree and agree enough.

    Returns pairs (a, b) of digests. They connect whatever all such pairs connect, but a node gives
    fewer of them than it has documents.

    `members` has digest, component and minwise. A node passes on to its children, level by level,
    until it has at most NODE_ROWS documents. What is larger at the last level is cut into parts and all pairs of
    parts are compared, so no pair of a node is left out. Nodes within one group have nothing to add.
    """
    path = F.array(*[F.xxhash64("tree", F.slice("minwise", F.col("tree") * DEPTH + 1, level))
                     for level in range(1, DEPTH + 1)])
    pending = (members.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
               .select("digest", "component", path.alias("path")))
    placed = None
    for level in range(DEPTH):
        pending = pending.withColumn("node", F.col("path")[level])
        sizes = (pending.groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("x"),
                                             F.max("component").alias("y"))
                 .where("x <> y").select("node", F.ceil(F.col("n") / NODE_ROWS).cast("int").alias("parts")))
        found = materialize(pending.join(sizes, "node"))
        done = (found if level == DEPTH - 1 else found.where("parts = 1")).drop("path")
        placed = done if placed is None else placed.unionByName(done)
        pending = found.where("parts > 1").drop("node", "parts")
        if level == DEPTH - 1 or pending.isEmpty():
            break
    placed = (placed.withColumn("parts", F.ceil(F.col("parts") * NODE_ROWS / LAST_ROWS).cast("int"))
              .join(members.select("digest", "minwise"), "digest"))

    def compare(rows: pa.Table) -> pa.Table:
        # In one order, so that the trees give the same links.
        rows = rows.sort_by("digest").combine_chunks()
        digest = rows["digest"].to_pylist()
        sketch = rows["minwise"].combine_chunks().flatten().to_numpy().reshape(len(digest), -1)
        group = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        part = rows["part"].to_numpy()
        across = rows["low"][0].as_py() != rows["high"][0].as_py()

        def near(i: int, others: np.ndarray) -> np.ndarray:
            others = others[group[others] != group[i]]
            if across:
                others = others[part[others] != part[i]]
            return others[(sketch[others] == sketch[i]).mean(axis=1) >= LEAST_AGREEMENT]

        links = joining_links(near, np.arange(len(digest)))
        return pa.table({"a": pa.array([digest[i] for i, _ in links], pa.binary()),
                         "b": pa.array([digest[j] for _, j in links], pa.binary())})

    return (in_parts(placed).groupBy("node", "low", "high").applyInArrow(compare, "a binary, b binary").distinct())


def near_copy_groups(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Link documents whose sets of `size`-word shingles are similar, and name each one's group.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is the document itself). Texts with fewer words are one shingle; those without words
    link with nothing. Documents without doc_id get no component_id and are kept. Every link is
    confirmed on full sets.

    Documents with equal sets are one from the start. Each other document is first compared with one
    partner, the first of the nodes it is in, which joins most copies of a large group at once. Only
    nodes where separate groups still meet are then branched and compared in full, and give only links
    that join groups. So thousands of near copies do not lead to rows for all their pairs.
    """
    sketched = materialize(sketches(docs, size))
    classes = materialize(sketched.where("digest is not null and doc_id is not null").groupBy("digest")
                          .agg(F.min("doc_id").alias("doc_id"), F.first("minwise").alias("minwise"), F.first("n_shingles").alias("n_shingles")))
    roots = classes.select("digest", "doc_id", F.posexplode(F.expr(f"transform(sequence(0, {TREES - 1}), "
                           f"t -> minwise[t * {DEPTH}])")).alias("tree", "token"))
    leaders = (roots.groupBy("tree", "token").agg(F.min(F.struct("doc_id", "digest")).alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("tree", "token", F.col("leader.digest").alias("b")))
    meetings = roots.join(leaders, ["tree", "token"]).where("digest <> b").select(F.col("digest").alias("a"), "b").distinct()
    first = classes.select(F.col("digest").alias("a"), F.col("minwise").alias("minwise_a"))
    second = classes.select(F.col("digest").alias("b"), F.col("minwise").alias("minwise_b"), "doc_id")
    rated = (meetings.join(first, "a").join(second, "b").withColumn("near", agreement("minwise_a", "minwise_b"))
             .where(F.col("near") >= LEAST_AGREEMENT))
    partner = F.min(F.struct((F.col("near") < similarity).alias("unsure"), "doc_id", "b")).alias("p")
    chosen = materialize(rated.groupBy("a").agg(partner).select("a", "p.b"))
    links = materialize(confirm(chosen, classes, docs, size, similarity))

    grouped = connected_components(links).withColumnRenamed("node", "digest")
    members = classes.join(grouped, "digest", "left").select(
        "digest", F.coalesce("component", "digest").alias("component"), "minwise", "n_shingles")
    more = links_between_groups(branch(members), members, classes, docs, size, similarity)
    grouped = connected_components(links.unionAll(more)).withColumnRenamed("node", "digest")
    groups = classes.select("digest", "doc_id").join(grouped, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select(F.col("digest").alias("own"), "component_id")
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, F.col("digest") == F.col("own"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
