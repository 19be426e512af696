"""Order-based numbering that stays distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.session import checkpoint_root


def index_in_order(df: DataFrame, order_col: str, name: str = "idx", start: int = 0,
                   chunk: int = 1_000_000) -> DataFrame:
    """Number rows `start, start+1, ...` in ascending order of the integer
    column `order_col` (ties broken arbitrarily but consistently).

    A global `row_number()` would pull every row into one task. Instead the
    rows are cut into chunks of `chunk` consecutive `order_col` values, each
    chunk numbers its own rows, and chunk offsets come from a table with one
    row per chunk, so no task sees more than one chunk.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_chunk").orderBy(order_col)))
    counts = keyed.groupBy("_chunk").agg(F.count("*").alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_chunk")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = local.join(offsets.select("_chunk", "_offset"), "_chunk")
    idx = (F.col("_offset") + F.col("_local") - 1 + start).cast("long")
    return out.withColumn(name, idx).drop("_chunk", "_local", "_offset")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the session's checkpoint folder and read it back.

    The bucketed operators below read their input twice (a local window
    and a small per-bucket table); checkpointing first means the upstream
    work (decoding, de-duplication) runs once and the lineage is cut at a
    durable point. The session must name that folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucketed(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    keyed = df.withColumn("_key", F.struct(*[F.col(k) for k in keys])).withColumn("_bk", bucket)
    return materialize(keyed)


def previous_in_order(df: DataFrame, keys: list[str], order_col: str, cols: list[str],
                      bucket: Column) -> DataFrame:
    """Add `prev_<c>` for each of `cols`: its value on the row just before,
    within `keys`, in ascending `order_col` (which must be unique per key).

    A plain `lag` over `partitionBy(keys)` puts a whole key in one task.
    Here rows are windowed per (key, bucket), where `bucket` must be
    non-decreasing in `order_col`; the first row of a bucket takes the
    last row of the previous non-empty bucket from a table with one row
    per (key, bucket).
    """
    b = _bucketed(df, keys, bucket)
    local = Window.partitionBy("_key", "_bk").orderBy(order_col)
    last_row = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
    tails = b.groupBy("_key", "_bk").agg(last_row.alias("_last"))
    tails = tails.select("_key", "_bk", F.lag("_last").over(
        Window.partitionBy("_key").orderBy("_bk")).alias("_prev_bucket"))
    out = b.withColumn("_first", F.row_number().over(local) == 1)
    out = out.withColumns({f"_lag_{c}": F.lag(c).over(local) for c in cols})
    out = out.join(tails, ["_key", "_bk"])
    out = out.withColumns({
        f"prev_{c}": F.when(F.col("_first"), F.col(f"_prev_bucket.{c}"))
        .otherwise(F.col(f"_lag_{c}")) for c in cols})
    return out.drop("_key", "_bk", "_first", "_prev_bucket", *[f"_lag_{c}" for c in cols])


def running_max_in_order(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                         out_col: str, bucket: Column) -> DataFrame:
    """Add `out_col`: the largest `value_col` over rows of the same key up to
    and including this one in `order_col` order (NULLs skipped).

    Bucketed like `previous_in_order`: a local running max per (key,
    bucket) plus the max of all earlier buckets from a per-bucket table.
    """
    b = _bucketed(df, keys, bucket)
    local = Window.partitionBy("_key", "_bk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = b.groupBy("_key", "_bk").agg(F.max(value_col).alias("_bmax"))
    carried = per_bucket.select("_key", "_bk", F.max("_bmax").over(
        Window.partitionBy("_key").orderBy("_bk")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = b.withColumn("_local_max", F.max(value_col).over(local)).join(carried, ["_key", "_bk"])
    out = out.withColumn(out_col, F.greatest("_local_max", "_carry"))
    return out.drop("_key", "_bk", "_local_max", "_carry")


def rank_within(df: DataFrame, keys: list[str], order_cols: list[Column], bucket: Column,
                name: str = "rank") -> DataFrame:
    """Add `name`: 1-based position of each row within `keys` in the order
    of `order_cols` (which should make rows unique within a key).

    `bucket` must never decrease along that order (a time truncated to the
    minute, a text prefix, ...). Each (key, bucket) numbers its own rows and
    adds the row count of the key's earlier buckets, taken from a table with
    one row per (key, bucket), so a large key spreads over many tasks.
    """
    b = _bucketed(df, keys, bucket)
    local = F.row_number().over(Window.partitionBy("_key", "_bk").orderBy(*order_cols))
    counts = b.groupBy("_key", "_bk").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_key", "_bk", F.coalesce(F.sum("_rows").over(
        Window.partitionBy("_key").orderBy("_bk")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    out = b.withColumn("_local", local).join(offsets, ["_key", "_bk"])
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_key", "_bk", "_local", "_offset")
