"""End-to-end batch jobs: read inputs from paths, write to sinks.

Jobs that feed one result into another (decode, then alert) write the
first result as a table and read it back: this cuts the lineage at a
durable point, so a lost executor never recomputes the decode, and the
second step scans only the columns it needs. Each run appends into its
own `run_id=<id>` partition of the shared tables, so appends never
collide and a run's rows can be found again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewatch.operators import alerts, blotter, decode, delivery, encode, flows, logbook, market, outcomes
from tapewatch.operators import synth
from tapewatch.sources import records as rec
from tapewatch.sources import symbols as sym
from tapewatch.sources.folders import folder_exists
from tapewatch.sources.logs import read_log_files, split_envelope
from tapewatch.sources.sinks import append_table, overwrite_table, write_session_files

UPSERTED_SCHEMA = T.StructType([
    T.StructField("shard_id", T.StringType()), T.StructField("sequence_number", T.LongType()),
    *decode.DECODED_SCHEMA, T.StructField("sequence_range", T.LongType())])


def _run_folder(table: str, run_id: str) -> str:
    return f"{table.rstrip('/')}/run_id={run_id}"


def decode_records_job(spark: SparkSession, records_path: str, decoded_sink: str,
                       quarantine_sink: str, run_id: str | None = None,
                       reasons: tuple[str, ...] = ("not_json",)) -> str:
    """Decode a records table: records that fail for one of `reasons` to the
    quarantine table, decoded rows appended to the decoded table. Every JSON
    object is decoded, also one that is quarantined for a missing value.
    Returns the run id."""
    run_id = run_id or uuid.uuid4().hex
    bound = rec.bind_envelopes(rec.read_records(spark, records_path))
    bad = bound.withColumn("reason", rec.quarantine_reason()).where(F.col("reason").isin(*reasons))
    append_table(bad.select("shard_id", "sequence_number", "arrival_ts", "reason", "data"),
                 _run_folder(quarantine_sink, run_id))
    append_table(decode.decode_messages(bound.where("is_object")),
                 _run_folder(decoded_sink, run_id))
    return run_id


def gross_notional_alert_job(spark: SparkSession, records_path: str, decoded_sink: str,
                             alert_sink: str, quarantine_sink: str) -> str:
    """Replay shipped records: quarantine unusable records, append decoded
    rows, then append one alert per order above the limit."""
    run_id = decode_records_job(spark, records_path, decoded_sink, quarantine_sink,
                                reasons=rec.QUARANTINE_REASONS)
    decoded = spark.read.schema(decode.DECODED_SCHEMA).parquet(_run_folder(decoded_sink, run_id))
    append_table(alerts.gross_notional_alerts(decode.new_orders(decoded)),
                 _run_folder(alert_sink, run_id))
    return run_id


def log_file_alert_job(spark: SparkSession, log_folder: str, decoded_sink: str,
                       alert_sink: str, name_glob: str = "fix.log.*") -> str:
    """The alert over archived log files: scan matching files (names with
    colons included), split, decode (appended), alert (appended)."""
    run_id = uuid.uuid4().hex
    lines = read_log_files(spark, log_folder, name_glob, line_numbers=False)
    decoded = decode.decode_messages(split_envelope(lines))
    append_table(decoded, _run_folder(decoded_sink, run_id))
    back = spark.read.schema(decode.DECODED_SCHEMA).parquet(_run_folder(decoded_sink, run_id))
    append_table(alerts.gross_notional_alerts(decode.new_orders(back)),
                 _run_folder(alert_sink, run_id))
    return run_id


def order_outcomes_job(spark: SparkSession, records_path: str, out: str) -> None:
    """Write the table of orders with their outcomes."""
    bound = rec.bind_envelopes(rec.read_records(spark, records_path))
    overwrite_table(outcomes.order_outcomes(bound), out)


def dedupe_records_job(spark: SparkSession, records_path: str, out: str) -> None:
    """Write the records table with redelivered copies removed."""
    overwrite_table(delivery.dedupe_records(rec.read_records(spark, records_path)), out)


def quarantine_job(spark: SparkSession, records_path: str, quarantine_sink: str) -> None:
    """Write the quarantine table of a records table."""
    append_table(rec.quarantine_records(rec.read_records(spark, records_path)), quarantine_sink)


def upsert_decoded(spark: SparkSession, records: DataFrame, table: str, range_bits: int = 45) -> None:
    """Upsert a batch of records into the decoded table keyed by
    (shard_id, sequence_number): keys already present are left as they
    are, new keys are inserted once, so replays and overlaps add nothing.

    Rows sharing a key are copies, so inserting only absent keys is the
    whole upsert. The table has a folder for each range of 2**`range_bits`
    sequence numbers, and only keys of the batch's own ranges are read. As
    sequence numbers rise with time, a range should hold some hours of records.
    """
    fresh = decode.decode_records(records, keep=("shard_id", "sequence_number"))
    fresh = fresh.dropDuplicates(["shard_id", "sequence_number"])
    sequence_range = F.shiftright("sequence_number", range_bits).alias("sequence_range")
    if folder_exists(spark, table):
        ranges = [row[0] for row in records.select(sequence_range).distinct().collect()]
        existing = keys_in_ranges(read_upserted(spark, table), ranges)
        fresh = fresh.join(existing, fresh.shard_id.eqNullSafe(existing.shard) & fresh.sequence_number.eqNullSafe(existing.number), "left_anti")
    # Rows of one range meet in few tasks, so a batch adds few files to each folder.
    placed = fresh.select("*", sequence_range).repartition("sequence_range", F.pmod(F.xxhash64("sequence_number"), F.lit(8)))
    placed.write.mode("append").partitionBy("sequence_range").parquet(table)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The decoded table that `upsert_decoded` keeps; a filter on `sequence_range` reads only those folders."""
    return spark.read.schema(UPSERTED_SCHEMA).parquet(table)


def keys_in_ranges(upserted: DataFrame, ranges: list[int | None]) -> DataFrame:
    """Keys of the table's rows in some ranges, as `shard`, `number`."""
    wanted = F.col("sequence_range").isin([x for x in ranges if x is not None])
    if None in ranges:
        wanted |= F.col("sequence_range").isNull()
    return upserted.where(wanted).select(F.col("shard_id").alias("shard"), F.col("sequence_number").alias("number"))


def write_symbols(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Write the symbol table loaded from raw CSV lines."""
    overwrite_table(sym.load_symbols(lines), out)


def write_logs_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Rewrite log lines as clean per-session files in log order."""
    ranked = logbook.clean_log_lines(lines)
    write_session_files(ranked, out_dir, "session", "line", ["rank"])


def restore_log_files_job(spark: SparkSession, records_path: str, out_dir: str) -> None:
    """Rebuild per-session log files from a records archive."""
    bound = rec.bind_envelopes(rec.read_records(spark, records_path)).where("is_object")
    write_session_files(logbook.restore_log_lines(bound), out_dir, "session", "line", ["rank"])


def orders_to_fix_logs_job(spark: SparkSession, blotter_path: str, out_dir: str) -> None:
    """Encode a blotter as FIX logs, one file per session in log order
    (log time, then sequence, then order before fill)."""
    orders = spark.read.parquet(blotter_path).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("side").isNotNull())
    lines = encode.encode_orders(orders.dropDuplicates(["order_id"]))
    write_session_files(lines, out_dir, "session", "line", ["log_time", "seq", "kind"])


def generate_logs_job(spark: SparkSession, runs_path: str, symbol_csv: str, seed: int,
                      out_dir: str) -> None:
    """Generate synthetic logs for a run list and write one file per session."""
    symbols = sym.load_symbols(sym.read_symbol_csv(spark, symbol_csv))
    lines = synth.generate_logs(spark.read.parquet(runs_path), symbols, seed)
    write_session_files(lines, out_dir, "session", "line", ["log_time", "seq", "kind"])


def ship_log_files_job(spark: SparkSession, log_folder: str, flow: flows.Flow, destination: str,
                       n_shards: int = 8) -> None:
    """Ship the lines of a folder's matching files as JSON records, one
    folder per shard below the flow's destination."""
    lines = read_log_files(spark, log_folder, "*")
    shipped = flows.ship_lines(lines, flow, n_shards)
    shipped.write.mode("append").partitionBy("shard").parquet(destination)


def route_flows_job(spark: SparkSession, log_folder: str, flow_list: list[flows.Flow],
                    out_dir: str) -> None:
    """Route a folder's log lines to every matching flow, each destination
    in its own folder."""
    lines = read_log_files(spark, log_folder, "*")
    routed = flows.route_lines(lines, flow_list)
    routed.write.mode("append").partitionBy("destination").parquet(out_dir)


def records_to_orders_job(spark: SparkSession, records_path: str, out: str) -> None:
    """Write the order table recovered from shipped new-order messages."""
    bound = rec.bind_envelopes(rec.read_records(spark, records_path)).where("is_object")
    bound = bound.withColumn("raw_message", F.col("fixlog_message"))
    overwrite_table(market.records_to_orders(decode.decode_messages(bound, keep=("raw_message",))),
                    out)


def blotter_quality_job(spark: SparkSession, blotter_path: str, symbols: DataFrame,
                        clean_out: str, quarantine_out: str) -> None:
    """Split a blotter: orders breaking any rule go to the quarantine table
    with their rules, the rest to the clean blotter."""
    orders = spark.read.parquet(blotter_path)
    breaks = blotter.blotter_rule_breaks(orders, symbols)
    overwrite_table(breaks, quarantine_out)
    failing = spark.read.parquet(quarantine_out).select("order_id").distinct()
    clean = blotter.distinct_orders(orders).join(failing, "order_id", "left_anti")
    overwrite_table(clean, clean_out)

