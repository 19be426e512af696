"""Trailing time-window totals per key, one output row per input row.

For a row of key k at time t the frame is every row of k with time in
[t - span, t], both ends included, so rows with equal time see each other.

Spark's bounded `rangeBetween` frame re-aggregates the whole frame for each
row (rows x frame size) and needs all rows of a key in one task. Here each
row instead emits events: `+v` at its own time and `-v` at the first
instant after it leaves every frame (time + span + 1 us). A running sum of
a key's events up to t, peers included, is then exactly the frame total at
t, and Spark computes running sums in one pass with O(1) work per row.

Keys are split by time bucket so no key is confined to one task: events
are hash-partitioned by (key, bucket of `bucket_us`), and a row in the last
span of a bucket is also copied, with its expiry, into the next bucket as
context. Every bucket can then finish its own rows' frames alone: one scan,
one shuffle, no join. With 10-minute buckets and a one-minute span a row
costs about 2.2 events on average; shorter buckets give a hot key more
tasks at the price of more copies.

NULL values are skipped by also counting non-NULL values: a frame whose
values are all NULL yields NULL, as SQL `SUM` does. NULL keys form one
group (keys travel inside a struct, which compares NULL fields as equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewatch.functions.times import epoch_micros

MINUTE_US = 60_000_000
DEFAULT_BUCKET_US = 10 * MINUTE_US


def _sum_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"decimal({min(38, dtype.precision + 10)},{dtype.scale})"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    return "double"


def trailing_totals(df: DataFrame, keys: list[str], time_col: str, sums: dict[str, str],
                    count_name: str, span_us: int = MINUTE_US,
                    bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add frame totals to every row of `df` with a non-NULL `time_col`.

    `sums` maps an output name to the input column it totals; `count_name`
    receives the number of rows in the frame. Sum types follow SQL `SUM`
    (bigint for integers, precision + 10 for decimals). Rows with a NULL
    time are dropped. `bucket_us` must exceed `span_us`.
    """
    if span_us < 0 or bucket_us <= span_us:
        raise ValueError("buckets must be longer than the span")
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    names = list(sums)
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    payload_type = df.select(payload.alias("p")).schema["p"].dataType

    def wide(name: str) -> Column:
        """The least int has no negative of its own type."""
        return F.col(name).cast("bigint") if isinstance(dtypes[name], (T.ByteType, T.ShortType, T.IntegerType)) else F.col(name)

    base = df.where(F.col(time_col).isNotNull()).select(
        F.struct(*[F.col(k) for k in keys]).alias("_key"),
        epoch_micros(time_col).alias("_t"),
        payload.alias("_row"),
        *[wide(sums[n]).alias(f"_v{i}") for i, n in enumerate(names)])
    bucket = F.floor(F.col("_t") / F.lit(bucket_us))
    bucket_end = (bucket + 1) * F.lit(bucket_us)
    leave_at = F.col("_t") + F.lit(span_us + 1)

    def event(part: Column, ts: Column, sign: int, home: bool) -> Column:
        fields = [part.alias("_b"), ts.alias("_ts"), F.lit(sign).alias("_sign"),
                  (F.col("_row") if home else F.lit(None).cast(payload_type)).alias("_row")]
        for i, _ in enumerate(names):
            v = F.col(f"_v{i}")
            fields.append((v if sign > 0 else -v).alias(f"_v{i}"))
            fields.append(F.when(v.isNull(), F.lit(0)).otherwise(F.lit(sign)).alias(f"_n{i}"))
        return F.struct(*fields)

    in_last_span = F.col("_t") >= bucket_end - F.lit(span_us)
    events = F.array(
        event(bucket, F.col("_t"), 1, True),
        F.when(leave_at < bucket_end, event(bucket, leave_at, -1, False)),
        F.when(in_last_span, event(bucket + 1, F.col("_t"), 1, False)),
        F.when(in_last_span, event(bucket + 1, leave_at, -1, False)))
    exploded = base.select("_key", F.inline(F.filter(events, lambda e: e.isNotNull())))
    exploded = exploded.withColumns({
        f"_v{i}": F.coalesce(F.col(f"_v{i}"), F.lit(0).cast(dtypes[sums[n]]))
        for i, n in enumerate(names)})

    running = Window.partitionBy("_key", "_b").orderBy("_ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = {}
    for i, n in enumerate(names):
        value = F.sum(f"_v{i}").over(running)
        nonnull = F.sum(f"_n{i}").over(running)
        totals[n] = F.when(nonnull > 0, value).try_cast(_sum_type(dtypes[sums[n]]))
    totals[count_name] = F.sum("_sign").over(running).cast("bigint")
    out = exploded.select("_row", *[c.alias(n) for n, c in totals.items()])
    return out.where(F.col("_row").isNotNull()).select("_row.*", *totals.keys())


def trailing_totals_plain(df: DataFrame, keys: list[str], time_col: str, sums: dict[str, str],
                          count_name: str, span_us: int = MINUTE_US) -> DataFrame:
    """The same totals with Spark's bounded range frame.

    Quadratic in frame size and one task per key; kept as the definition
    the fast path is tested against.
    """
    t = epoch_micros(time_col)
    w = Window.partitionBy(*keys).orderBy("_t").rangeBetween(-span_us, 0)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out = df.where(F.col(time_col).isNotNull()).withColumn("_t", t)
    cols = {n: F.sum(c).over(w).try_cast(_sum_type(dtypes[c])) for n, c in sums.items()}
    cols[count_name] = F.count(F.lit(1)).over(w).cast("bigint")
    return out.withColumns(cols).drop("_t")


GROSS_SUMS = {"TotalGrossQuantity": "Quantity", "TotalGrossNotional": "Notional"}
GROSS_COUNT = "TotalGrossOrderCount"


def rolling_gross(orders: DataFrame, time_col: str = "event_time", key: str = "Symbol",
                  span_us: int = MINUTE_US, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each order's trailing-window gross quantity, notional and order count
    for its symbol. Buys and sells both add; sums are not narrowed."""
    return trailing_totals(orders, [key], time_col, GROSS_SUMS, GROSS_COUNT,
                           span_us=span_us, bucket_us=bucket_us)


def rolling_quantity(orders: DataFrame, time_col: str = "event_time", key: str = "Symbol",
                     span_us: int = MINUTE_US) -> DataFrame:
    """Each order's trailing-window gross quantity (`TotalGrossQuantity`)."""
    return trailing_totals(orders, [key], time_col, {"TotalGrossQuantity": "Quantity"},
                           "_rows", span_us=span_us).drop("_rows")


def rolling_notional(orders: DataFrame, time_col: str = "event_time", key: str = "Symbol",
                     span_us: int = MINUTE_US) -> DataFrame:
    """Each order's trailing-window gross notional (`TotalGrossNotional`)."""
    return trailing_totals(orders, [key], time_col, {"TotalGrossNotional": "Notional"},
                           "_rows", span_us=span_us).drop("_rows")


def rolling_order_count(orders: DataFrame, time_col: str = "event_time", key: str = "Symbol",
                        span_us: int = MINUTE_US) -> DataFrame:
    """Each order's trailing-window order count (`TotalGrossOrderCount`)."""
    return trailing_totals(orders, [key], time_col, {}, GROSS_COUNT, span_us=span_us)
