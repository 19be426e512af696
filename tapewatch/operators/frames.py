"""What lies behind an alert: when its trailing frame was complete, which of
its orders came late, and who sent them.

Sums over a trailing frame can be kept by adding and subtracting; a maximum
cannot. `trailing_max` cuts time into blocks as long as a frame, so that a
frame is the end of one block and the beginning of the next, and takes the
larger of the two blocks' running maxima. `frame_shares` turns each sender's
running sums into intervals, ranks the frames in time order once, and so
emits exactly the pairs of frames and senders that belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import epoch_micros, format_log_time, from_epoch_micros
from tapewatch.operators.alerts import ALERT_LIMIT, over_threshold
from tapewatch.operators.ordering import materialize
from tapewatch.operators.rolling import DEFAULT_BUCKET_US, MINUTE_US, rolling_gross, trailing_totals


def _placed(df: DataFrame, keys: list[str], time_col: str, *more: Column | str) -> DataFrame:
    """`_key` (NULLs compare equal in it) and `_t` in microseconds; rows without a time are dropped."""
    timed = df.where(F.col(time_col).isNotNull())
    return timed.select(F.struct(*[F.col(k) for k in keys]).alias("_key"), epoch_micros(time_col).alias("_t"), *more)


def trailing_max(df: DataFrame, keys: list[str], time_col: str, value_col: str, name: str,
                 span_us: int = MINUTE_US) -> DataFrame:
    """For each distinct `_key` and `_t` of `df`: the largest `value_col` of the
    rows of that key up to `span_us` before that time and at it, as `name`."""
    steps = _placed(df, keys, time_col, F.col(value_col).alias("_v")).groupBy("_key", "_t").agg(F.max("_v").alias("_v"))
    block = F.floor(F.col("_t") / F.lit(span_us + 1))
    nothing = F.lit(None).cast(steps.schema["_v"].dataType)
    # Each time stands in its own block, and asks the one before for all from the frame's start on.
    rows = steps.select("_key", "_t", F.inline(F.array(
        F.struct(block.alias("_b"), F.col("_t").alias("_at"), F.lit(False).alias("_asks"), F.col("_v")),
        F.struct((block - 1).alias("_b"), (F.col("_t") - span_us).alias("_at"), F.lit(True).alias("_asks"), nothing.alias("_v")))))
    in_block = Window.partitionBy("_key", "_b")
    upto = in_block.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = in_block.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    halves = rows.select("_key", "_t", F.when(F.col("_asks"), F.max("_v").over(since)).otherwise(F.max("_v").over(upto)).alias("_v"))
    return halves.groupBy("_key", "_t").agg(F.max("_v").alias(name))


def with_lateness(rows: DataFrame, time_col: str, arrival_col: str, lateness_us: int,
                  bucket_us: int = MINUTE_US) -> DataFrame:
    """Add `late`: whether a row's time was behind the watermark when it arrived,
    that is, behind the largest time of all earlier arrivals less the lateness.

    Minutes of arrival are windowed on their own; what earlier ones had seen
    comes from a table with one row per minute.
    """
    arrivals = rows.groupBy(F.col(arrival_col).alias("_arrival")).agg(F.max(epoch_micros(time_col)).alias("_seen"))
    arrivals = arrivals.withColumn("_minute", F.floor(epoch_micros("_arrival") / F.lit(bucket_us)))

    def earlier(window) -> Column:
        return F.max("_seen").over(window.rowsBetween(Window.unboundedPreceding, -1))

    minutes = arrivals.groupBy("_minute").agg(F.max("_seen").alias("_seen"))
    carried = minutes.select("_minute", earlier(Window.orderBy("_minute")).alias("_carried"))
    marks = arrivals.withColumn("_local", earlier(Window.partitionBy("_minute").orderBy("_arrival"))).join(carried, "_minute")
    marks = marks.select(F.col("_arrival").alias(arrival_col), F.greatest("_local", "_carried").alias("_mark"))
    behind = epoch_micros(time_col) < F.col("_mark") - F.lit(lateness_us)
    return rows.join(marks, arrival_col).withColumn("late", F.coalesce(behind, F.lit(False))).drop("_mark")


def alert_latency(orders: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Per alert: when the last record of its frame arrived, and how long after
    the order's own time that was. `orders` has `event_time` and `arrival_ts`."""
    orders = materialize(orders.select("Symbol", "Quantity", "Notional", "event_time", "arrival_ts").where("event_time IS NOT NULL"))
    alerts = over_threshold(rolling_gross(orders.drop("arrival_ts")), limit)
    complete = trailing_max(orders, ["Symbol"], "event_time", "arrival_ts", "completed_ts")
    found = _placed(alerts, ["Symbol"], "event_time", "Symbol", "event_time").join(complete, ["_key", "_t"])
    return found.select("Symbol", format_log_time("event_time").alias("EventTimeStamp"), "completed_ts",
                        F.floor((epoch_micros("completed_ts") - F.col("_t")) / 1000).alias("latency_ms"))


def late_alerts(orders: DataFrame, lateness_us: int = MINUTE_US, limit=ALERT_LIMIT) -> DataFrame:
    """Alerts that an engine with this lateness bound misses or emits late: the
    order itself came late, or its frame stays within the limit without the rows
    that did."""
    orders = materialize(orders.select("Symbol", "Notional", "event_time", "arrival_ts").where("event_time IS NOT NULL"))
    marked = with_lateness(orders, "event_time", "arrival_ts", lateness_us)
    marked = marked.withColumn("_on_time", F.when(~F.col("late"), F.col("Notional")))
    totals = trailing_totals(marked.select("Symbol", "event_time", "late", "Notional", "_on_time"), ["Symbol"], "event_time",
                             {"full_notional": "Notional", "on_time_notional": "_on_time"}, "_rows")
    cap = F.lit(limit).cast("decimal(38,2)")
    in_time = F.coalesce(F.col("on_time_notional") > cap, F.lit(False))
    missed = totals.where((F.col("full_notional") > cap) & (F.col("late") | ~in_time))
    complete = trailing_max(orders, ["Symbol"], "event_time", "arrival_ts", "completed_ts")
    found = _placed(missed, ["Symbol"], "event_time", *missed.columns).join(complete, ["_key", "_t"])
    return found.select("Symbol", format_log_time("event_time").alias("EventTimeStamp"), F.col("late").alias("order_late"),
                        "on_time_notional", "full_notional", "completed_ts")


def frame_shares(rows: DataFrame, frames: DataFrame, span_us: int = MINUTE_US, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each frame with every sender in it: `_key`, `_t`, `_sender`, `orders`, `notional`.

    `rows` has `_key`, `_t`, `_sender` and `_v`; `frames` has distinct `_key` and
    `_t`, a frame's last moment. Both are cut into buckets of time; the last span
    of a bucket also counts in the next, so no key has to fit in one task.
    """
    bucket = F.floor(F.col("_t") / F.lit(bucket_us))
    bucket_end, leaves = (bucket + 1) * F.lit(bucket_us), F.col("_t") + F.lit(span_us + 1)

    def step(part: Column, at: Column, sign: int) -> Column:
        return F.struct(part.alias("_b"), at.alias("_at"), F.lit(sign).alias("_n"), (F.col("_v") * sign).alias("_sum"),
                        F.when(F.col("_v").isNotNull(), sign).otherwise(0).alias("_values"))

    last_span = F.col("_t") >= bucket_end - F.lit(span_us)
    steps = rows.select("_key", "_sender", F.inline(F.filter(F.array(
        step(bucket, F.col("_t"), 1), F.when(leaves < bucket_end, step(bucket, leaves, -1)),
        F.when(last_span, step(bucket + 1, F.col("_t"), 1)), F.when(last_span, step(bucket + 1, leaves, -1))), lambda x: x.isNotNull())))
    steps = steps.groupBy("_key", "_b", "_sender", "_at").agg(*[F.sum(name).alias(name) for name in ("_n", "_sum", "_values")])
    both = steps.withColumn("_frame", F.lit(0)).unionByName(
        frames.select("_key", bucket.alias("_b"), F.col("_t").alias("_at"), F.lit(1).alias("_frame")), allowMissingColumns=True)

    in_bucket = Window.partitionBy("_key", "_b")
    sender = Window.partitionBy("_key", "_b", "_frame", "_sender").orderBy("_at")
    so_far = sender.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # How many frames end before a moment: a frame's own rank, and where an interval's frames begin.
    ranked = both.repartition("_key", "_b").withColumns({
        "_rank": F.coalesce(F.sum("_frame").over(in_bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_frames": F.sum("_frame").over(in_bucket)}).where("_frames > 0")
    ranked = materialize(ranked.withColumns({
        "_until": F.coalesce(F.lead("_rank").over(sender), F.col("_frames")), "orders": F.sum("_n").over(so_far),
        "_total": F.sum("_sum").over(so_far), "_known": F.sum("_values").over(so_far)}))
    spans = ranked.where("_frame = 0 AND orders > 0 AND _until > _rank")
    inside = spans.select("_key", "_b", "_sender", "orders", F.when(F.col("_known") > 0, F.col("_total")).cast("decimal(28,2)").alias("notional"),
                          F.explode(F.sequence("_rank", F.col("_until") - 1)).alias("_rank"))
    ends = ranked.where("_frame = 1").select("_key", "_b", "_rank", F.col("_at").alias("_t"))
    return inside.join(ends, ["_key", "_b", "_rank"]).select("_key", "_t", "_sender", "orders", "notional")


def alert_contributors(orders: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Per alerting symbol and time, each session in the frame with its orders,
    their notional and its share of the frame's total."""
    orders = materialize(orders.select("Symbol", "Quantity", "Notional", "event_time", "fixlog_session").where("event_time IS NOT NULL"))
    alerts = over_threshold(rolling_gross(orders.drop("fixlog_session")), limit)
    frames = materialize(_placed(alerts, ["Symbol"], "event_time", "TotalGrossNotional").groupBy("_key", "_t").agg(F.first("TotalGrossNotional").alias("_whole")))
    rows = _placed(orders, ["Symbol"], "event_time", F.struct("fixlog_session").alias("_sender"), F.col("Notional").alias("_v"))
    found = frame_shares(rows, frames).join(frames, ["_key", "_t"])
    return found.select("_key.Symbol", format_log_time(from_epoch_micros("_t")).alias("EventTimeStamp"), "_sender.fixlog_session", "orders", "notional",
                        (F.col("notional").cast("double") / F.col("_whole").cast("double")).alias("share"))
