"""Delivery of the record stream: redelivered copies, retries, lateness.

A stream record is identified by (shard_id, sequence_number); rows sharing
that key are copies a consumer saw twice. A producer retry re-sends the
same line under a new sequence number, so it is a distinct record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.tags import text_digest
from tapewatch.functions.times import epoch_micros, parse_log_time

RECORD_KEY = ("shard_id", "sequence_number")
RECORD_COLUMNS = ("sequence_number", "shard_id", "partition_key", "arrival_ts", "data")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per stream record; retries under new sequence numbers stay."""
    return records.dropDuplicates(list(RECORD_KEY)).select(*RECORD_COLUMNS)


def redelivery_report(bound: DataFrame) -> DataFrame:
    """Per session: rows, distinct records, distinct payloads, consumer
    replays (rows - records) and producer retries (records - payloads).

    `bound` holds every record row, with a NULL session where the record
    did not bind. Payloads are compared by their 16-byte digest, so the
    distinct count shuffles digests rather than whole JSON texts.
    """
    stats = bound.groupBy("fixlog_session").agg(
        F.count("*").alias("rows"),
        F.count_distinct(*RECORD_KEY).alias("records"),
        F.count_distinct(text_digest("data")).alias("payloads"))
    return stats.select(
        "fixlog_session", "rows", "records", "payloads",
        (F.col("rows") - F.col("records")).alias("replays"),
        (F.col("records") - F.col("payloads")).alias("retries"))


def late_records(bound: DataFrame, bound_ms: int = 60_000) -> DataFrame:
    """Records that arrived more than `bound_ms` after their log time, or
    before it. `lag_ms` is rounded toward negative infinity."""
    timed = bound.withColumn("event_time", parse_log_time("fixlog_timestamp")).where(
        F.col("event_time").isNotNull())
    lag = F.floor((epoch_micros("arrival_ts") - epoch_micros("event_time")) / F.lit(1000))
    timed = timed.withColumn("lag_ms", lag.cast("long"))
    return timed.where((F.col("lag_ms") > bound_ms) | (F.col("lag_ms") < 0)).select(
        "shard_id", "sequence_number", "fixlog_session", "event_time", "arrival_ts", "lag_ms")
