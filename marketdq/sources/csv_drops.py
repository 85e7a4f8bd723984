"""Vendor CSV drops: files in a landing folder read as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame, root: str) -> DataFrame:
    # Each file is one row of text; its lines are numbered from 1. A file is
    # one vendor drop of a few hundred lines, so one task holds it easily.
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    # The path comes as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring_index(path, base + "/", -1)
    return (files.select(name.alias("file_name"),
                         F.posexplode(F.split(F.col("value"), "\n")).alias("_i", "line"))
            .select("file_name", (F.col("_i") + 1).alias("line_no"), "line"))


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of all files under `root`, named relative to it."""
    files = (spark.read.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").load(root))
    return _lines(files, root)


def stream_csv_lines(spark: SparkSession, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Lines of the files arriving under `root`, at most `max_files_per_trigger` per micro-batch."""
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(root))
    return _lines(files, root)
