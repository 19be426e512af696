"""Throughput statistics per session and per log file.

`total_bytes` follows the generator's own count, message length plus 28
per line (a 26-character timestamp and two separators, no session);
`file_bytes` is what the line really takes on disk in UTF-8 with its
newline. Both are plain aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import epoch_micros, parse_log_time
from tapewatch.sources.logs import file_name, split_fields

# Bytes the generator adds to each message when it counts a line.
COUNTED_LINE_OVERHEAD = 28
ROTATED_PREFIX = "fix.log.__"
SESSION_COLUMNS = ("session", "start_time", "end_time", "total_msgs", "total_seconds", "msgs_per_sec",
                   "total_bytes", "file_bytes", "avg_msg_size")


def with_rates(df: DataFrame) -> DataFrame:
    """Add duration, message rate and mean size to per-session totals."""
    seconds = (epoch_micros("end_time") - epoch_micros("start_time")) / F.lit(1_000_000.0)
    df = df.withColumn("total_seconds", seconds.cast("double"))
    df = df.withColumn("msgs_per_sec", F.when(
        F.col("total_seconds") > 0, F.col("total_msgs") / F.col("total_seconds")))
    return df.withColumn("avg_msg_size", F.when(
        F.col("total_msgs") > 0, F.col("total_bytes") / F.col("total_msgs")))


def session_totals(bound: DataFrame) -> DataFrame:
    """Per session text: time range, messages and sizes, of a table or a stream."""
    rows = bound.where(F.col("fixlog_session").isNotNull() & F.col("fixlog_message").isNotNull())
    line = F.concat_ws(" ", F.coalesce(F.col("fixlog_timestamp"), F.lit("")),
                       F.col("fixlog_session"), F.col("fixlog_message"))
    t = parse_log_time("fixlog_timestamp")
    return rows.groupBy(F.col("fixlog_session").alias("session")).agg(
        F.min(t).alias("start_time"), F.max(t).alias("end_time"),
        F.count("*").alias("total_msgs"),
        F.sum(F.length("fixlog_message") + COUNTED_LINE_OVERHEAD).cast("long").alias("total_bytes"),
        F.sum(F.octet_length(line) + 1).cast("long").alias("file_bytes"))


def session_stats(bound: DataFrame) -> DataFrame:
    """Per session text: its totals, duration, rate and mean size."""
    return with_rates(session_totals(bound)).select(*SESSION_COLUMNS)


def file_session_stats(lines: DataFrame) -> DataFrame:
    """Per log file: the session statistics of its lines plus its true size.

    Lines with fewer than two spaces carry no message; they count toward
    the line count and file size only.
    """
    split = lines.select("path", "value", *split_fields("value", ("_ts", "_session", "_msg")))
    has_msg = F.col("_msg").isNotNull()
    t = F.when(has_msg, parse_log_time("_ts"))
    stats = split.groupBy("path").agg(
        F.count("*").alias("line_count"),
        F.count_distinct(F.when(has_msg, F.col("_session"))).alias("sessions"),
        F.min(t).alias("start_time"), F.max(t).alias("end_time"),
        F.count(F.when(has_msg, 1)).alias("total_msgs"),
        F.sum(F.when(has_msg, F.length("_msg") + COUNTED_LINE_OVERHEAD)).cast("long")
        .alias("total_bytes"),
        F.sum(F.octet_length("value") + 1).cast("long").alias("file_bytes"))
    return with_rates(stats).select(
        "path", "line_count", "sessions", "start_time", "end_time", "total_msgs",
        "total_seconds", "msgs_per_sec", "total_bytes", "file_bytes", "avg_msg_size")


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct lines, headers, short lines, time range,
    whether it is a rotated copy and whether its last line is cut short."""
    spaces = F.length("value") - F.length(F.regexp_replace("value", " ", ""))
    t = parse_log_time(F.substring_index("value", " ", 1))
    inv = lines.groupBy("path").agg(
        F.count("*").alias("rows"),
        F.count_distinct("line_number").alias("lines"),
        F.max("line_number").alias("max_line"),
        F.count_distinct(F.when(F.col("value") == "HEADER", F.col("line_number")))
        .alias("header_lines"),
        F.count_distinct(F.when(spaces < 2, F.col("line_number"))).alias("short_lines"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"),
        F.max_by("value", "line_number").alias("_last"))
    return inv.select(
        "path", "rows", "lines", "max_line", "header_lines", "short_lines", "first_time",
        "last_time", file_name("path").startswith(ROTATED_PREFIX).alias("rotated"),
        (~F.col("_last").endswith("|")).alias("cut_last"))
