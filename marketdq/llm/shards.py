"""Shards that each hold the same mixture of sources, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.operators.grouped import global_rank


def unit(value: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(value, 11) / F.lit(float(1 << 53))


def interleave(rows: DataFrame, shards: int = 16, source: str = "source", seed: int = 1) -> DataFrame:
    """Add shard and slot so that every shard holds all sources in their overall proportions.

    Rows are put in a seeded random order within their source. A row's place in that order, as a
    fraction of the source's rows, is its place in the whole; the whole is cut into shards of equal
    row counts, at most one apart. So each shard holds each source's share to within two rows, and
    within a shard the sources stay interleaved. `slot` counts from 0 within the shard.

    A NULL source is a source of its own. Repeated rows each take their own slot; which of them
    comes first is arbitrary. Existing columns called shard or slot are replaced. Ranks come from
    range-partitioned sorts, so a source that holds a third of all rows spans many tasks.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    own = {c: f"_c{i}" for i, c in enumerate(kept)}
    named = rows.select(*[F.col(f"`{c}`").alias(n) for c, n in own.items()], F.col(source).alias("_source"))
    plain = [n for n, kind in named.dtypes if "map" not in kind and "variant" not in kind and n != "_source"]
    mixed = (named.withColumn("_order", F.xxhash64(F.lit(seed), *plain))
             .withColumn("_tie", F.monotonically_increasing_id()))
    ranked = global_rank(mixed, ["_source"], ["_order", "_tie"])
    # A fraction per source keeps sources of equal size from taking turns in the same order throughout.
    start = unit(F.xxhash64(F.lit(seed), F.coalesce(F.col("_source").cast("string"), F.lit(""))))
    placed = ranked.withColumn("_place", (F.col("_rank") + start) / F.col("_n")).drop("_rank", "_n")
    whole = global_rank(placed, [], ["_place", "_source", "_tie"])
    shard = F.expr(f"(_rank * {shards}L) div _n")
    first = F.expr(f"(_shard * _n + {shards - 1}L) div {shards}L")
    return (whole.withColumn("_shard", shard)
            .select(*[F.col(n).alias(c) for c, n in own.items()], F.col("_shard").cast("int").alias("shard"),
                    (F.col("_rank") - first).alias("slot")))


def write_shards(rows: DataFrame, path: str, shards: int = 16, source: str = "source", seed: int = 1) -> None:
    """Write the shards as folders shard=0, shard=1 and so on, new ones only, each in slot order."""
    (interleave(rows, shards, source, seed).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def shard_layout(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and slot, with its size in bytes and checksum instead of its text."""
    text = F.coalesce("text", F.lit(""))
    light = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(light, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
