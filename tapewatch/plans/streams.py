"""Streaming queries replayed over a table folder, each a function of
(spark, tables_dir).

Each one runs its pump over the records table as a file stream until all
of it is processed, in a fresh folder below the session's checkpoint
folder, then flushes pending state with an end-of-input marker where the
pump holds any, and returns what the pump's sink holds. The same pumps
run live with a one-second trigger (see `tapewatch.streaming.pumps`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.session import fresh_work_dir, read_table
from tapewatch.sources.folders import make_dirs
from tapewatch.streaming import logs, pumps, sessions
from tapewatch.streaming.rolling import END_OF_INPUT_TIME, end_of_input_marker

FAST_TRIGGER = "100 milliseconds"


def records_path(tables_dir: str) -> str:
    """The records table as a stream source, be it one file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/fix_records.parquet*"


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def end_input(spark: SparkSession, marker_folder: str) -> None:
    """Drop the end-of-input marker into a pump's marker folder."""
    # One file, so the marker appears in the folder in a single rename.
    end_of_input_marker(spark).coalesce(1).write.mode("append").parquet(marker_folder)


def _layout(spark: SparkSession, name: str) -> dict[str, str]:
    work = fresh_work_dir(spark, name)
    paths = {k: f"{work}/{k}" for k in ("sink", "sink2", "markers", "checkpoint")}
    make_dirs(spark, paths["markers"])
    return paths


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decode pump replayed over the records: its decoded sink."""
    p = _layout(spark, "stream_decode")
    _run(pumps.start_decode(spark, records_path(tables_dir), p["sink"], p["sink2"], p["checkpoint"],
                            available_now=True))
    return spark.read.parquet(p["sink"])


def _flushed(spark: SparkSession, start, p: dict[str, str]) -> None:
    """Run a stateful pump over everything, then end its input.

    The pump runs on a short processing-time trigger; once all records are
    processed the end-of-input marker is dropped in, and the pump is
    stopped after a micro-batch has run with the watermark the marker
    pushed, which is the batch that emits every pending row.
    """
    queries = start()
    queries = queries if isinstance(queries, list) else [queries]
    for q in queries:
        q.processAllAvailable()
    end_input(spark, p["markers"])
    flushed_year = END_OF_INPUT_TIME[:4]
    try:
        for q in queries:
            q.processAllAvailable()
            if not any("watermark" in pr.get("eventTime", {}) for pr in q.recentProgress):
                continue
            while q.isActive:  # the last batch may take long; only its end counts
                if q.exception() is not None:
                    raise q.exception()
                marks = [pr.get("eventTime", {}).get("watermark", "") for pr in q.recentProgress]
                if any(m >= flushed_year for m in marks if m):
                    break
                time.sleep(0.2)
            else:
                raise q.exception() or RuntimeError("the pump stopped before it had emitted all rows")
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def stream_rolling_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling-totals pump replayed and flushed: every completed frame."""
    p = _layout(spark, "stream_rolling_gross")
    _flushed(spark, lambda: pumps.start_rolling(
        spark, records_path(tables_dir), p["sink"], p["markers"], p["checkpoint"], trigger=FAST_TRIGGER), p)
    return spark.read.parquet(p["sink"])


def stream_gross_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert pump replayed and flushed: its alert sink."""
    p = _layout(spark, "stream_gross_alerts")
    _flushed(spark, lambda: pumps.start_alerts(
        spark, records_path(tables_dir), p["sink"], p["markers"], p["checkpoint"], trigger=FAST_TRIGGER), p)
    return spark.read.parquet(p["sink"])


def stream_alert_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both chained pumps replayed and flushed: the alert sink."""
    p = _layout(spark, "stream_alert_chain")
    _flushed(spark, lambda: pumps.start_alert_chain(
        spark, records_path(tables_dir), p["sink2"], p["sink"], p["markers"], p["checkpoint"],
        trigger=FAST_TRIGGER), p)
    return spark.read.parquet(p["sink"])


def stream_dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicating pump replayed: each stream record once."""
    p = _layout(spark, "stream_dedupe_records")
    _run(pumps.start_dedupe(spark, records_path(tables_dir), p["sink"], p["checkpoint"], available_now=True))
    return spark.read.parquet(p["sink"])


def stream_notional_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute-bucket pump replayed and flushed: every closed bucket."""
    p = _layout(spark, "stream_notional_per_minute")
    _flushed(spark, lambda: pumps.start_minute_buckets(
        spark, records_path(tables_dir), p["sink"], p["markers"], p["checkpoint"], trigger=FAST_TRIGGER), p)
    return spark.read.parquet(p["sink"])


def stream_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session-statistics pump replayed: its current table."""
    p = _layout(spark, "stream_session_stats")
    records = pumps.read_record_stream(spark, records_path(tables_dir))
    _run(sessions.start_session_stats(spark, records, p["sink"], p["checkpoint"], available_now=True))
    return sessions.read_session_stats(spark, p["sink"])


def _delivered(spark: SparkSession, tables_dir: str, flows: DataFrame, name: str, n_shards: int) -> DataFrame:
    p = _layout(spark, name)
    make_dirs(spark, p["sink"])
    lines = logs.stream_lines(spark, f"{tables_dir.rstrip('/')}/fix_log_lines.parquet*")
    _run(logs.start_flows(spark, lines, flows, p["sink"], p["checkpoint"], n_shards, available_now=True))
    return logs.read_delivered(spark, p["sink"])


def stream_route_flows(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """All shipper flows served until every line is sent: what each received."""
    return _delivered(spark, tables_dir, read_table(spark, tables_dir, "shipper_flows"), "stream_route_flows", n_shards)


def stream_log_files(spark: SparkSession, tables_dir: str, flow_id: int = 1, n_shards: int = 8) -> DataFrame:
    """One converting flow served until every line is sent: its JSON records."""
    flow = read_table(spark, tables_dir, "shipper_flows").where(F.col("flow_id") == flow_id)
    return _delivered(spark, tables_dir, flow, "stream_log_files", n_shards).select("path", "line_number", F.col("payload").alias("json"))
