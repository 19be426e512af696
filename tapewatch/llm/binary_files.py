"""Binary files written and read by Spark's own sources, on any file system
that it reaches and with its commit of finished tasks only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(chunks: DataFrame, path: str, separator: str, rows_per_file: int = 0) -> None:
    """Write the one binary column of `chunks` as files, one for each partition
    or, if given, for each `rows_per_file` rows, with `separator` behind every
    row. The format must allow for it there."""
    (name,) = chunks.columns
    chunks.select(F.col(name).cast("string").alias("value")).write.option("lineSep", separator).option("maxRecordsPerFile", rows_per_file).text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: `path`, `content`."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
