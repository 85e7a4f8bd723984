"""Connected components of a graph held as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.operators.sizing import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked node to the smallest node it can reach.

    `links` has columns a and b of one orderable type, in any direction; NULL ends and loops are
    ignored. Returns node and component, one row per node with a link to another.

    Links are turned towards the smallest neighbour, first from larger nodes and then from smaller
    ones, until each node points at the smallest of its component. The number of rounds grows with
    the logarithm of the longest path. Smallest neighbours are partial aggregates, so a node
    with very many links costs each task one row; joins back to the links are plain equi-joins, which adaptive
    execution splits for such nodes. Each round is written out, so lost executors cost one round.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
                  .join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u <> v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        turned = larger.join(least, "u")
        edges = materialize(turned.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                            .unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                         F.max(F.struct("u", "v"))).first()
        if seen == state:
            roots = edges.select("v", "v").distinct()
            return edges.unionAll(roots).toDF("node", "component")
        state = seen
