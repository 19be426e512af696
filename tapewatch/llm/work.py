"""Shared steps of the corpus operators: intermediate tables, bounded samples
and slices of Arrow text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.session import fresh_work_dir

#: Text handled at once inside a task; bounds a Python worker's memory.
SLICE_BYTES = 4 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back, so that
    later readers neither recompute it nor depend on the executors that made it."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About `rows` rows of `df`, chosen by a hash of `key`; all of them if
    there are no more. Rows with a null key never enter a sample."""
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.count()
    if total <= rows:
        return keyed
    steps = 1 << 30
    return keyed.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(steps)) < int(steps * rows / total))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str | None]]:
    """The texts of an Arrow array as lists of about `limit` bytes each."""
    part: list[str | None] = []
    size = 0
    for value in texts:
        text = value.as_py()
        part.append(text)
        size += len(text) if text else 0
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part
