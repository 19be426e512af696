"""Rebuilding clean per-session logs from shipped records or kept files.

Lines are made distinct within a session, then ranked in log order with
the bucketed rank operator, so a session holding a third of all lines is
still ranked by many tasks. Ties in time are broken by tag 34 as a
number, then orders before replies, then the line text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.tags import DIGITS, tag_value
from tapewatch.functions.times import parse_log_time, to_minute
from tapewatch.operators.ordering import rank_within
from tapewatch.sources.logs import split_fields


def _tie_breakers(line: str) -> list:
    seq = tag_value(line, "34", DIGITS).try_cast("decimal(38,0)")
    not_order = F.when(tag_value(line, "35", "[^|]+") == "D", 0).otherwise(1)
    return [seq.asc_nulls_last(), not_order.asc(), F.col(line).asc()]


def restore_log_lines(bound: DataFrame) -> DataFrame:
    """`session, rank, line` from bound envelopes: each distinct line once,
    ranked by log-time text, tag 34, orders first, then line text."""
    rows = bound.where(F.col("fixlog_timestamp").isNotNull()
                       & F.col("fixlog_session").isNotNull()
                       & F.col("fixlog_message").isNotNull())
    lines = rows.select(
        F.col("fixlog_session").alias("session"),
        F.col("fixlog_timestamp").alias("_ts"),
        F.concat_ws(" ", "fixlog_timestamp", "fixlog_session", "fixlog_message").alias("line"))
    lines = lines.dropDuplicates(["session", "line"])
    # A prefix of the time text never decreases along the text order.
    ranked = rank_within(lines, ["session"], [F.col("_ts").asc()] + _tie_breakers("line"),
                         F.substring("_ts", 1, 16))
    return ranked.select("session", "rank", "line")


def clean_log_lines(lines: DataFrame) -> DataFrame:
    """`session, rank, log_time, line` from raw log lines.

    Lines with fewer than two spaces or an unparsable time are dropped;
    lines are distinct by text within a session (re-read files and rotated
    copies collapse); ranks follow log time, tag 34, orders first, text.
    """
    split = lines.select("value", *split_fields("value", ("_ts", "session", "_msg")))
    kept = (split.withColumn("log_time", parse_log_time("_ts"))
            .where(F.col("_msg").isNotNull() & F.col("log_time").isNotNull())
            .select("session", "log_time", F.col("value").alias("line"))
            .dropDuplicates(["session", "line"]))
    ranked = rank_within(kept, ["session"], [F.col("log_time").asc()] + _tie_breakers("line"),
                         to_minute("log_time"))
    return ranked.select("session", "rank", "log_time", "line")
