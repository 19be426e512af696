"""Order and reply integrity: unanswered orders, orphan replies, mismatched
fills, reject shares, reply latency and sequence-number gaps.

Orders are tag-35 'D' messages identified by tag 11; replies are '8'
(fill) or 'j' (business reject) pointing back through tag 41. Every check
joins or groups on (session, id), which hashes well even when one session
sends a third of all traffic; replayed copies are collapsed before any
join so repeats never multiply into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.tags import DIGITS, field_text, tag_value
from tapewatch.functions.times import epoch_micros, parse_log_time
from tapewatch.operators.ordering import materialize, previous_in_order

REPLY_TYPES = ("8", "j")


def _with_ids(bound: DataFrame) -> DataFrame:
    m = "fixlog_message"
    return (bound.where(F.col(m).isNotNull() & F.col("fixlog_session").isNotNull())
            .withColumns({"_type": tag_value(m, "35", "[^|]+"),
                          "_clordid": tag_value(m, "11"),
                          "_orig": tag_value(m, "41")}))


def _order_reply_groups(bound: DataFrame) -> DataFrame:
    """One row per (session, id) over orders (id = tag 11) and replies
    (id = tag 41): order copies and first order time, reply copies and the
    earliest reply's type. A single grouping, no self-join."""
    msgs = _with_ids(bound)
    is_order = (F.col("_type") == "D") & F.col("_clordid").isNotNull()
    is_reply = F.col("_type").isin(*REPLY_TYPES) & F.col("_orig").isNotNull()
    keyed = msgs.where(is_order | is_reply).select(
        "fixlog_session", "fixlog_timestamp", "_type", is_order.alias("_is_order"),
        F.when(is_order, F.col("_clordid")).otherwise(F.col("_orig")).alias("_id"))
    first_reply = F.min(F.when(~F.col("_is_order"), F.struct(
        F.col("fixlog_timestamp").isNull(), F.col("fixlog_timestamp"), F.col("_type"))))
    return keyed.groupBy("fixlog_session", "_id").agg(
        F.count(F.when(F.col("_is_order"), 1)).alias("_orders"),
        F.min(F.when(F.col("_is_order"), F.col("fixlog_timestamp"))).alias("_order_time"),
        F.count(F.when(~F.col("_is_order"), 1)).alias("_replies"),
        first_reply.alias("_first_reply"))


def unanswered_orders(bound: DataFrame) -> DataFrame:
    """Orders with no fill or reject carrying their id in the same session."""
    groups = _order_reply_groups(bound)
    return groups.where((F.col("_orders") > 0) & (F.col("_replies") == 0)).select(
        "fixlog_session", F.col("_id").alias("clordid"), F.col("_order_time").alias("order_time"),
        F.col("_orders").alias("copies"))


def orphan_replies(bound: DataFrame) -> DataFrame:
    """Replies whose id matches no order of their session.

    `reply_type` is the type of the earliest such reply by log-time text
    (fill before reject on ties; replies without a time come last).
    """
    groups = _order_reply_groups(bound)
    return groups.where((F.col("_replies") > 0) & (F.col("_orders") == 0)).select(
        "fixlog_session", F.col("_id").alias("origclordid"),
        F.col("_first_reply._type").alias("reply_type"), F.col("_replies").alias("replies"))


# Order fields a reply must repeat unchanged: quantity, price, side, symbol.
ECHOED_TAGS = ("38", "44", "54", "55")


def fill_mismatch(bound: DataFrame) -> DataFrame:
    """Replies whose quantity, price, side or symbol text differ from the
    order they answer; one row per differing tag, distinct rows only."""
    m = "fixlog_message"
    msgs = bound.where(F.col(m).isNotNull()).select(
        F.col("fixlog_session").alias("session"),
        field_text(m, "35").alias("_type"),
        field_text(m, "11").alias("_v11"),
        field_text(m, "41").alias("_v41"),
        *[field_text(m, t).alias(f"_v{t}") for t in ECHOED_TAGS])
    # Both sides of the pairing read these few fields; writing them once
    # keeps the records from being parsed twice.
    msgs = materialize(msgs.where(F.col("_type").isin("D", *REPLY_TYPES)))
    values = [f"_v{t}" for t in ECHOED_TAGS]
    orders = (msgs.where(F.col("_type") == "D")
              .select("session", F.col("_v11").alias("clordid"),
                      *[F.col(v).alias("o" + v) for v in values]).distinct())
    replies = (msgs.where(F.col("_type").isin(*REPLY_TYPES))
               .select("session", F.col("_v41").alias("clordid"),
                       F.col("_type").alias("reply_type"),
                       *[F.col(v).alias("r" + v) for v in values]).distinct())
    # Ids count per session, so a message without a session pairs with
    # nothing: plain equality on both keys.
    pairs = orders.join(replies, (orders.session == replies.session)
                        & (orders.clordid == replies.clordid))
    diffs = F.array(*[
        F.when(~F.col(f"o_v{t}").eqNullSafe(F.col(f"r_v{t}")),
               F.struct(F.lit(t).alias("tag"), F.col(f"o_v{t}").alias("order_value"),
                        F.col(f"r_v{t}").alias("reply_value")))
        for t in ECHOED_TAGS])
    out = pairs.select(orders.session, orders.clordid, "reply_type",
                       F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("_d"))
    return out.select("session", "clordid", "reply_type", "_d.tag", "_d.order_value",
                      "_d.reply_value").distinct()


def reject_rate_by_session(bound: DataFrame) -> DataFrame:
    """Per session: distinct orders, fills and rejects seen, and the share
    of rejects among answered orders."""
    m = "fixlog_message"
    msgs = (bound.where(F.col(m).isNotNull() & F.col("fixlog_session").isNotNull())
            .withColumns({"_type": tag_value(m, "35", "[^|]"),
                          "_v11": tag_value(m, "11", DIGITS),
                          "_v41": tag_value(m, "41", DIGITS)})
            .where(F.col("_type").isin("D", *REPLY_TYPES)))
    stats = msgs.groupBy(F.col("fixlog_session").alias("session")).agg(
        F.count_distinct(F.when(F.col("_type") == "D", F.col("_v11"))).alias("orders"),
        F.count_distinct(F.when(F.col("_type") == "8", F.col("_v41"))).alias("fills"),
        F.count_distinct(F.when(F.col("_type") == "j", F.col("_v41"))).alias("rejects"))
    answered = F.col("fills") + F.col("rejects")
    return stats.withColumn(
        "reject_share", F.when(answered > 0, F.col("rejects") / answered))


def reply_latency_by_session(bound: DataFrame) -> DataFrame:
    """Per session: order-to-reply latency in ms (count, min, mean, max).

    Each message contributes its sending time (tag 52) to its id (tag 11
    for orders, 41 for replies); one grouping by (session, id) pairs the
    earliest order time with the earliest reply time, no join needed.
    """
    msgs = _with_ids(bound).withColumn("_sent", parse_log_time(tag_value("fixlog_message", "52")))
    is_order = F.col("_type") == "D"
    is_reply = F.col("_type").isin(*REPLY_TYPES)
    keyed = msgs.where(is_order | is_reply).withColumn(
        "_id", F.when(is_order, F.col("_clordid")).otherwise(F.col("_orig")))
    pairs = keyed.where(F.col("_id").isNotNull()).groupBy("fixlog_session", "_id").agg(
        F.min(F.when(is_order, F.col("_sent"))).alias("_o"),
        F.min(F.when(is_reply, F.col("_sent"))).alias("_r"))
    pairs = pairs.where(F.col("_o").isNotNull() & F.col("_r").isNotNull()).withColumn(
        "_ms", F.floor((epoch_micros("_r") - epoch_micros("_o")) / 1000).cast("long"))
    return pairs.groupBy(F.col("fixlog_session").alias("session")).agg(
        F.count("*").alias("pairs"), F.min("_ms").alias("min_ms"),
        F.avg("_ms").alias("mean_ms"), F.max("_ms").alias("max_ms"))


def sequence_gaps(bound: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Missing tag-34 ranges per (session, sender), including 1..s-1 when
    the smallest number seen is s > 1.

    Numbers are de-duplicated first; consecutive distinct numbers are
    paired with the bucketed previous-row operator, so a busy session is
    split over buckets of `bucket_size` sequence numbers.
    """
    m = "fixlog_message"
    seqs = (bound.where(F.col(m).isNotNull() & F.col("fixlog_session").isNotNull())
            .select("fixlog_session",
                    tag_value(m, "49").alias("sender"),
                    tag_value(m, "34", DIGITS).try_cast("bigint").alias("seq"))
            .where(F.col("sender").isNotNull() & F.col("seq").isNotNull())
            .distinct())
    bucket = F.floor(F.col("seq") / F.lit(bucket_size))
    paired = previous_in_order(seqs, ["fixlog_session", "sender"], "seq", ["seq"], bucket)
    first_missing = F.coalesce(F.col("prev_seq") + 1, F.lit(1))
    gaps = paired.where(F.col("seq") > first_missing)
    return gaps.select("fixlog_session", "sender", first_missing.cast("long").alias("first_missing"),
                       (F.col("seq") - 1).cast("long").alias("last_missing"))
