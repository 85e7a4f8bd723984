"""Tables that grow step by step, each step writing only its own rows.

A step is a numbered folder. A job that repeats a step, as a stream does after a failure, replaces
exactly what the step wrote before; a step without its `_SUCCESS` mark does not count.

A keyed table holds the newest row of each key. Its steps stay small, and readers merge them with a base that
now and then takes up the earlier steps. Merging rows twice changes nothing, so a fold that fails or
runs beside a reader does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketdq.operators.dedup import latest_per_key
from marketdq.sinks.storage import child_names, exists
from marketdq.sinks.versioned import current_version, version_path, write_version

_FOLDER = "step_no="


def step_path(root: str, number: int) -> str:
    """A step's folder is a partition of the table, so one scan reads many of them."""
    return f"{root.rstrip('/')}/{_FOLDER}{number}"


def complete_steps(spark: SparkSession, root: str, after: int = 0) -> list[int]:
    """Numbers of the steps later than `after` whose write completed."""
    numbers = sorted(int(name[len(_FOLDER):]) for name in child_names(spark, root) if name.startswith(_FOLDER))
    return [n for n in numbers if n > after and exists(spark, f"{step_path(root, n)}/_SUCCESS")]


def write_step(df: DataFrame, root: str, number: int, partition_by: list[str] | None = None) -> int:
    """Write `df` as the step `number`, replacing what it held before."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(step_path(root, number))
    return number


def read_steps(spark: SparkSession, root: str, schema: StructType, after: int = 0,
               numbers: list[int] | None = None) -> DataFrame:
    """The rows of all complete steps later than `after`, or of the given ones, in one scan."""
    paths = [step_path(root, n) for n in (complete_steps(spark, root, after) if numbers is None else numbers)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())


def merge_newest(stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[str],
                 broadcast_rows: int = 2_000_000) -> DataFrame:
    """The newest row per key of `stored`, which has one per key, and `incoming`.

    NULL is a key value like any other. While `incoming` is small enough to broadcast its keys,
    stored rows of other keys are neither shuffled nor sorted.
    """
    renamed = {k: f"_new_{k}" for k in keys}
    fresh = incoming.select(*[F.col(k).alias(n) for k, n in renamed.items()])
    fresh = F.broadcast(fresh) if incoming.count() <= broadcast_rows else fresh.distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(n)) for k, n in renamed.items()])
    met = stored.join(fresh, same, "left_semi").unionByName(incoming)
    return stored.join(fresh, same, "left_anti").unionByName(latest_per_key(met, keys, order))


@dataclass(frozen=True)
class KeyedTable:
    """The newest row per key under `root`, by the columns of `order`, compared in turn."""
    root: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def steps(self) -> str:
        return f"{self.root}/steps"

    @property
    def base(self) -> str:
        return f"{self.root}/base"

    def put(self, rows: DataFrame, number: int) -> int:
        """Write the newest of `rows` per key as one step."""
        newest = latest_per_key(rows, list(self.keys), list(self.order))
        return write_step(newest.select(*self.schema.fieldNames()), self.steps, number)

    def _stored(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """The base and the last step it holds. Its version number is that step's."""
        last = current_version(spark, self.base)
        if last is None:
            return spark.createDataFrame([], self.schema), 0
        return spark.read.schema(self.schema).parquet(version_path(self.base, last)), last

    def read(self, spark: SparkSession) -> DataFrame:
        base, last = self._stored(spark)
        later = read_steps(spark, self.steps, self.schema, after=last)
        if not last:
            return latest_per_key(later, list(self.keys), list(self.order))
        return merge_newest(base, later, list(self.keys), list(self.order))

    def fold(self, spark: SparkSession, share: float = 0.25) -> bool:
        """Write a new base once the steps outside it hold more than `share` of its rows.

        So each row is rewritten a few times at most however many steps there are. The last step stays out, as
        a stream may still repeat it with another result.
        """
        base, last = self._stored(spark)
        ready = complete_steps(spark, self.steps, after=last)[:-1]
        if not ready:
            return False
        later = read_steps(spark, self.steps, self.schema, numbers=ready)
        if last and later.count() <= share * base.count():
            return False
        merged = merge_newest(base, later, list(self.keys), list(self.order)) if last else latest_per_key(later, list(self.keys), list(self.order))
        write_version(merged.hint("rebalance"), self.base, version=ready[-1])
        return True
