"""Tables stored as numbered versions so readers never see a partial write.

Each write goes to a new folder `v<number>` under the table root. Spark
marks a folder complete with `_SUCCESS` when its job commits; readers take
the newest complete version. There is a single writer per table. Older
versions stay in place for readers that already hold them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketdq.sinks.storage import child_names, exists

_PREFIX = "v"


def all_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all version folders, complete or not, in order."""
    out = []
    for name in child_names(spark, root):
        if name.startswith(_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def next_version(spark: SparkSession, root: str) -> int:
    known = all_versions(spark, root)
    return (known[-1] + 1) if known else 1


def current_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> int | None:
    """The newest version whose write completed (its `marker` exists), or None."""
    for v in reversed(all_versions(spark, root)):
        if exists(spark, f"{version_path(root, v)}/{marker}"):
            return v
    return None


def read_current(spark: SparkSession, root: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of the table, or None when there is none.

    Given a schema, the table has exactly its columns.
    """
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read.format(fmt)
    if schema is None:
        return reader.load(version_path(root, v))
    return reader.schema(schema).load(version_path(root, v)).select(*schema.fieldNames())


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None,
                  writer_options: dict | None = None, version: int | None = None) -> int:
    """Write `df` as the next version and return its number.

    The new folder is fresh, so a failed or interrupted write leaves the
    previous version current; it becomes current only once committed. A caller
    that gives the `version` itself replaces what a failed attempt at it left.
    """
    writer: DataFrameWriter = (df.write.format(fmt).mode("overwrite" if version else "errorifexists")
                               .option("partitionOverwriteMode", "static"))
    version = version or next_version(df.sparkSession, root)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    for k, v in (writer_options or {}).items():
        writer = writer.option(k, v)
    writer.save(version_path(root, version))
    return version


def replace_keyed_rows(df: DataFrame, root: str, keys: list[str], files: int = 1) -> int:
    """Write a new version: stored rows whose keys are absent from `df`, plus `df`.

    Suits small tables with one or a few rows per key, such as per-batch
    metrics: a replayed batch replaces its own rows, and readers switch to
    the new version only once it is complete.
    """
    spark = df.sparkSession
    current = read_current(spark, root)
    merged = df
    if current is not None:
        new = df.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        merged = current.join(new, same, "left_anti").unionByName(df)
    return write_version(merged.coalesce(files), root)
