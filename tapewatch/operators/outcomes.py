"""What became of orders and of logging runs.

Both work on distinct timed lines, so retries and replays add nothing. Order ids
and session names are used again by later runs, so messages are matched by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.tags import DIGITS, tag_value
from tapewatch.functions.times import epoch_micros, parse_log_time
from tapewatch.operators.decode import decode_messages
from tapewatch.sources.records import FIXLOG_NAMES

ORDER, FILL, REJECT = "NewOrderSingle", "Execution", "BusinessReject"


def timed_lines(bound: DataFrame) -> DataFrame:
    """Distinct envelopes without NULLs whose log time parses, with that `time`."""
    lines = bound.select(*FIXLOG_NAMES).distinct().dropna()
    return lines.withColumn("time", parse_log_time("fixlog_timestamp")).where(F.col("time").isNotNull())


def order_outcomes(bound: DataFrame) -> DataFrame:
    """One row per order line: `outcome` is filled, rejected or open, by the earliest
    reply that answers it.

    A reply answers the latest order of its session and id that is not after it.
    So the first reply from an order's time on is that order's, unless a later
    order came before the reply. One shuffle by session and id finds both.
    """
    ids = timed_lines(bound).withColumns({
        "session": F.col("fixlog_session"),
        "clordid": tag_value("fixlog_message", "11", DIGITS),
        "answers": tag_value("fixlog_message", "41", DIGITS)})
    lines = decode_messages(ids, keep=("session", "clordid", "answers", "time"))
    is_order = F.col("MessageType") == ORDER
    lines = lines.where(is_order | (F.col("MessageType").isin(FILL, REJECT) & F.col("answers").isNotNull())).select(
        "session", "clordid", "time", "Symbol", "Side", "Quantity", "Price", "MessageType",
        F.when(is_order, F.col("clordid")).otherwise(F.col("answers")).alias("id"),
        # Orders without an id have no reply; this keeps them from meeting in one group.
        F.when(is_order & F.col("clordid").isNull(), F.xxhash64("fixlog_message", "time")).alias("apart"))
    by_time = Window.partitionBy("session", "id", "apart").orderBy("time")
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = by_time.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    lines = lines.withColumn("order_time", F.max(F.when(is_order, F.col("time"))).over(until_now))
    reply = F.when(~is_order, F.struct("time", (F.col("MessageType") == REJECT).alias("rejected"), "order_time"))
    orders = lines.withColumn("reply", F.min(reply).over(from_now)).where(is_order)
    answered = F.col("reply.order_time") == F.col("time")
    return orders.select(
        "session", "clordid", F.col("time").alias("order_time"), "Symbol", "Side", "Quantity", "Price",
        F.when(answered, F.when(F.col("reply.rejected"), "rejected").otherwise("filled")).otherwise("open").alias("outcome"),
        F.when(answered, F.col("reply.time")).alias("reply_time"))


def run_report(bound: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of the manifest, also for runs that shipped nothing.

    A line belongs to the latest run of its session name that had started by then;
    of runs that started at once, to the one with the largest `session_id`. Each
    run therefore owns the time up to the next start.
    """
    runs = runs.select(
        "session_id", F.concat_ws("@", F.col("pid").cast("string"), "host").alias("session"),
        F.col("started_at").cast("timestamp_ntz").alias("started_at"), "minutes", "reject_rate")
    owners = runs.groupBy("session", "started_at").agg(F.max("session_id").alias("session_id"))
    owners = owners.withColumn("until", F.lead("started_at").over(Window.partitionBy("session").orderBy("started_at")))
    lines = decode_messages(timed_lines(bound).withColumn("name", F.col("fixlog_session")), keep=("name", "time"))
    lines = lines.select("name", "time", "MessageType")
    mine = ((F.col("name") == F.col("session")) & (F.col("time") >= F.col("started_at"))
            & (F.col("until").isNull() | (F.col("time") < F.col("until"))))
    kinds = {"orders": ORDER, "fills": FILL, "rejects": REJECT}
    counts = lines.join(owners, mine).groupBy("session_id").agg(
        F.count("*").alias("messages"), F.max("time").alias("last"),
        *(F.count_if(F.col("MessageType") == kind).alias(name) for name, kind in kinds.items()))
    seen = runs.join(counts, "session_id", "left").fillna(0, ["messages", *kinds])
    replies = F.col("fills") + F.col("rejects")
    return seen.select(
        "session_id", "session", "messages", *kinds,
        F.coalesce("minutes", F.lit(10)).cast("int").alias("requested_minutes"),
        ((epoch_micros("last") - epoch_micros("started_at")) / 1_000_000).alias("ran_seconds"),
        F.coalesce("reject_rate", F.lit(0)).cast("int").alias("requested_rate"),
        F.when(replies > 0, F.col("rejects") / replies).alias("reject_share"))
