"""Trailing-window totals on a stream, one row per order once its frame is
complete.

Spark rejects `OVER` windows on streams, and `window()` emits one row per
time bucket, which answers a different question. So the per-row frame is
kept in state with `transformWithStateInPandas`:

* Rows are keyed by (part, bucket): a hash of the symbol and a few minutes
  of event time. A row in the last span of a bucket is also sent to the
  next bucket as context, so every group completes the frames of its own
  rows alone, and a hot symbol's state never holds more than one bucket.
* A group's state is a list of chunks. A micro-batch appends its new rows
  as one chunk and neither reads nor rewrites what is there.
* A timer at the bucket's end fires once the watermark has passed it, when
  every row that can still fall in a frame (ties included) has arrived.
  All frames are then summed in one pass and the state is dropped.

Notionals travel as integers (cents, in two halves) with counts of their
values, so sums are exact and an all-NULL frame stays NULL.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tapewatch.functions.times import epoch_micros, from_epoch_micros
from tapewatch.operators.rolling import MINUTE_US

# A symbol no decoder can produce (decoded symbols are capital letters and
# dots): its row ends the input and takes the watermark past every order.
END_OF_INPUT_SYMBOL = "~end-of-input~"
END_OF_INPUT_TIME = "2201-12-31 00:00:00"

# Later orders count as this late for the watermark only, so that the end of
# input passes orders of any date: 2200-01-01. (pandas timestamps end in 2262.)
CEILING_US = 7_258_118_400_000_000

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_LOW_BITS = 1 << 31
_VALUES = ("quantity", "has_quantity", "cents_high", "cents_low", "has_cents")


def watermark_time(time_col: str, symbol_col: str = "Symbol") -> Column:
    """What moves the watermark: a row's time, or the end-of-input flag."""
    ended = F.col(symbol_col).eqNullSafe(F.lit(END_OF_INPUT_SYMBOL))
    return F.timestamp_micros(F.when(ended, epoch_micros(F.lit(END_OF_INPUT_TIME))).otherwise(
        F.least(epoch_micros(time_col), F.lit(CEILING_US))))


def frame_sums(symbol: np.ndarray, t: np.ndarray, values: np.ndarray, targets: np.ndarray, span_us: int) -> np.ndarray:
    """For each target row, the sums of `values` (a row per column) over all
    rows of its symbol at its time or up to `span_us` before, and their number."""
    order = np.lexsort((t, symbol))
    symbol, t = symbol[order], t[order]
    sums = np.concatenate([np.zeros((len(values) + 1, 1), np.int64),
                           np.cumsum(np.vstack([values[:, order], np.ones(len(t), np.int64)]), axis=1)], axis=1)
    # Symbols lie one behind the other on one axis, further apart than a frame.
    first, size = t.min(), int(t.max() - t.min()) + span_us + 2
    line = symbol * size + (t - first)
    at = line[np.argsort(order, kind="stable")[targets]]
    return sums[:, np.searchsorted(line, at, "right")] - sums[:, np.searchsorted(line, at - span_us, "left")]


class FrameTotals(StatefulProcessor):
    """Keeps a (part, bucket)'s rows until the bucket is over, then emits the
    totals of each of its own rows."""

    def __init__(self, span_us: int, bucket_us: int, carried: Sequence[str]):
        self.span_us, self.bucket_us, self.carried = span_us, bucket_us, list(carried)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.chunks = handle.getListState("chunks", "chunk binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [batch for batch in rows if len(batch)]
        # The watermark treats later buckets like the ceiling, so their timer stands there too.
        over_ms = min((int(key[1]) + 1) * self.bucket_us, CEILING_US) // 1000
        # Rows behind the watermark come too late; their bucket may have been emitted.
        if frames and over_ms > timerValues.getCurrentWatermarkInMs():
            rows = pd.concat(frames)[["Symbol", "t_us", "home", *_VALUES, *self.carried]]
            if not self.chunks.exists():
                self.handle.registerTimer(over_ms)
            self.chunks.appendValue((pickle.dumps({name: rows[name].to_numpy() for name in rows}, protocol=5),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        chunks = [pickle.loads(chunk) for (chunk,) in self.chunks.get()]
        self.chunks.clear()
        rows = {name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]}
        targets = np.flatnonzero(rows["home"].astype(bool))
        if len(targets):
            symbol = pd.factorize(rows["Symbol"], use_na_sentinel=False)[0]
            values = np.vstack([rows[name].astype(np.int64) for name in _VALUES])
            sums = frame_sums(symbol, rows["t_us"].astype(np.int64), values, targets, self.span_us)
            yield pd.DataFrame({name: rows[name][targets] for name in ("Symbol", "t_us", *self.carried)}
                               | dict(zip((*_VALUES, "frame_rows"), sums, strict=True)))

    def close(self) -> None:
        pass


def rolling_gross_stream(orders: DataFrame, lateness: str = "30 minutes",
                         span_us: int = MINUTE_US, bucket_us: int = 5 * MINUTE_US,
                         time_col: str = "event_time", parts: int = 16,
                         carried: Sequence[str] = ("fixlog_session", "fixlog_message")) -> DataFrame:
    """Streaming trailing-window gross totals for new orders.

    `orders` is a streaming DataFrame with Symbol, Quantity, Notional, a
    TIMESTAMP_NTZ `time_col` and the `carried` string columns. Output (append
    mode) matches the batch rolling totals: Symbol, event_time, the carried
    columns, TotalGrossQuantity, TotalGrossNotional, TotalGrossOrderCount.
    Orders without a time are left out. `parts` is how many groups share a
    bucket; only symbols of one part meet in a task. Start the query inside
    `rocksdb_state`, as list state needs that store.
    """
    if bucket_us < span_us:
        raise ValueError("buckets must be at least as long as the span")
    cents = (F.col("Notional") * 100).cast("long")
    timed = orders.where(F.col(time_col).isNotNull()).select(
        "Symbol", watermark_time(time_col).alias("_wm_time"), epoch_micros(time_col).alias("t_us"),
        F.coalesce(F.col("Quantity").cast("long"), F.lit(0)).alias("quantity"), F.col("Quantity").isNotNull().alias("has_quantity"),
        F.coalesce(F.floor(cents / F.lit(_LOW_BITS)).cast("long"), F.lit(0)).alias("cents_high"),
        F.coalesce(F.pmod(cents, F.lit(_LOW_BITS)), F.lit(0)).alias("cents_low"), cents.isNotNull().alias("has_cents"),
        *carried).withWatermark("_wm_time", lateness)
    bucket = F.floor(F.col("t_us") / F.lit(bucket_us))
    last_span = F.col("t_us") >= (bucket + 1) * F.lit(bucket_us) - F.lit(span_us)
    copies = F.array(
        F.struct(bucket.alias("_bucket"), F.lit(True).alias("home")),
        F.when(last_span, F.struct((bucket + 1).alias("_bucket"), F.lit(False).alias("home"))))
    keyed = timed.select("*", F.pmod(F.xxhash64("Symbol"), F.lit(parts)).alias("_part"),
                         F.inline(F.filter(copies, lambda c: c.isNotNull())))
    text = "".join(f", {name} string" for name in carried)
    out = keyed.groupBy("_part", "_bucket").transformWithStateInPandas(
        FrameTotals(span_us, bucket_us, carried),
        f"Symbol string, t_us bigint{text}, quantity bigint, has_quantity bigint, cents_high bigint, cents_low bigint, "
        "has_cents bigint, frame_rows bigint", "append", "EventTime")
    whole = F.col("cents_high").cast("decimal(20,0)") * F.lit(_LOW_BITS) + F.col("cents_low")
    return out.where(~F.col("Symbol").eqNullSafe(F.lit(END_OF_INPUT_SYMBOL))).select(
        "Symbol", from_epoch_micros("t_us").alias("event_time"), *carried,
        F.when(F.col("has_quantity") > 0, F.col("quantity")).alias("TotalGrossQuantity"),
        F.when(F.col("has_cents") > 0, (whole / 100).cast("decimal(28,2)")).alias("TotalGrossNotional"),
        F.col("frame_rows").alias("TotalGrossOrderCount"))


class rocksdb_state:
    """Queries started inside this context keep their state in RocksDB; the
    session's own setting is as before afterwards."""

    def __init__(self, spark):
        self.conf = spark.conf

    def __enter__(self) -> None:
        self.before = self.conf.get(PROVIDER_CONF, None)
        self.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)

    def __exit__(self, *_) -> None:
        if self.before is None:
            self.conf.unset(PROVIDER_CONF)
        else:
            self.conf.set(PROVIDER_CONF, self.before)


def end_of_input_marker(spark, time: str = END_OF_INPUT_TIME) -> DataFrame:
    """One order row on the reserved symbol. Appending it to an order stream's
    marker source takes the watermark past every pending order, whatever its
    date, so a finite replay emits all of them."""
    return spark.createDataFrame(
        [(END_OF_INPUT_SYMBOL, None, None, None, None)],
        "Symbol string, Quantity int, Notional decimal(18,2), fixlog_session string, "
        "fixlog_message string").withColumn("event_time", F.lit(time).cast("timestamp_ntz"))
