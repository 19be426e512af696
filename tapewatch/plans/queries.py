"""Queries over a folder of tables, each a function of (spark, tables_dir).

Every function reads the tables it needs from `<tables_dir>/<name>.parquet`
and returns a DataFrame. Those that read an intermediate table twice write it
to the checkpoint folder while they are built; the rest runs on use.
They are thin compositions of the operators, so the same plans can be
pointed at any records, log-line or blotter table of the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions import tags
from tapewatch.functions.globs import glob_to_regex
from tapewatch.operators import (
    alerts, archive, blotter, decode, delivery, encode, flows, frames, lineage, logbook, market, outcomes, profile, rolling,
    stats, synth,
)
from tapewatch.plans import jobs
from tapewatch.session import fresh_work_dir, read_table
from tapewatch.sources import records as rec
from tapewatch.sources import symbols as symbols_src
from tapewatch.sources.logs import lines_in_folder, split_envelope


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.read_records(spark, f"{tables_dir.rstrip('/')}/fix_records.parquet")


def _decoded(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return decode.decode_records(_records(spark, tables_dir), keep=keep)


def _rolled(spark: SparkSession, tables_dir: str, *carried: str) -> DataFrame:
    """Trailing totals of each new order, with the `carried` columns: whatever is
    named here goes through the window's shuffle."""
    orders = decode.new_orders(_decoded(spark, tables_dir))
    return rolling.rolling_gross(orders.select("Symbol", "Quantity", "Notional", "event_time", *carried))


# Envelopes and decoding.

def scan_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-object record bound to the three envelope columns, with
    the field-name set it used ('fixlog', 'legacy' or 'none')."""
    return rec.scan_envelopes(_records(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become usable decoded rows, with the first reason."""
    return rec.quarantine_records(_records(spark, tables_dir))


def extract_tag(spark: SparkSession, tables_dir: str, tag: str = "55",
                pattern: str = tags.SYMBOL_PATTERN) -> DataFrame:
    """One tag's value from every JSON-object record's message."""
    bound = rec.bind_envelopes(_records(spark, tables_dir)).where("is_object")
    return bound.select("shard_id", "sequence_number",
                        tags.tag_value("fixlog_message", tag, pattern).alias("value"))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON-object record decoded into the eleven typed columns."""
    return _decoded(spark, tables_dir)


def decode_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line split into the envelope and decoded."""
    lines = split_envelope(read_table(spark, tables_dir, "fix_log_lines"))
    return decode.decode_messages(lines, keep=("path", "line_number"))


def new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded new orders with their parsed event time."""
    orders = decode.new_orders(_decoded(spark, tables_dir))
    return orders.select("Symbol", "Quantity", "Price", "Notional", "Side", "SideSign",
                         "fixlog_session", "fixlog_message", "fixlog_timestamp", "event_time")


# Rolling window and alerts.

def rolling_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed new order's trailing-minute gross totals for its symbol."""
    return _rolled(spark, tables_dir, "fixlog_session", "fixlog_message").select(
        "Symbol", "event_time", "fixlog_session", "fixlog_message",
        "TotalGrossQuantity", "TotalGrossNotional", "TotalGrossOrderCount")


def gross_notional_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the shipped records through decode and the alert rule."""
    orders = decode.new_orders(_decoded(spark, tables_dir))
    return alerts.gross_notional_alerts(orders)


def log_file_alerts(spark: SparkSession, tables_dir: str,
                    path_glob: str = "/tmp/fix.log.*") -> DataFrame:
    """The alert rule over archived log lines whose path matches a glob."""
    lines = read_table(spark, tables_dir, "fix_log_lines")
    lines = lines.where(F.col("path").rlike(glob_to_regex(path_glob)))
    decoded = decode.decode_messages(split_envelope(lines))
    return alerts.gross_notional_alerts(decode.new_orders(decoded))


def alerts_by_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rule with the window on stream arrival time."""
    decoded = _decoded(spark, tables_dir, keep=("arrival_ts",))
    orders = decoded.where(F.col("MessageType") == "NewOrderSingle")
    return alerts.gross_notional_alerts(orders, time_col="arrival_ts")


def _arrived_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.new_orders(_decoded(spark, tables_dir, keep=("arrival_ts",)))


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert, when the last record of its frame arrived and how late that was."""
    return frames.alert_latency(_arrived_orders(spark, tables_dir))


def late_alerts(spark: SparkSession, tables_dir: str, lateness_ms: int = 60_000) -> DataFrame:
    """Alerts that a live engine with this lateness bound would miss or emit late."""
    return frames.late_alerts(_arrived_orders(spark, tables_dir), lateness_ms * 1000)


def alert_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert frame, each sending session's orders, notional and share."""
    return frames.alert_contributors(decode.new_orders(_decoded(spark, tables_dir)))


def alerts_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending session: how many of its orders alerted."""
    return alerts.alerts_by_session(_rolled(spark, tables_dir, "fixlog_session"))


def alert_counts_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: alert count, first and last alert, peak alerting notional."""
    return alerts.alert_counts_by_symbol(_rolled(spark, tables_dir))


def peak_rolling_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: peak trailing notional and order count."""
    return alerts.peak_rolling_notional(_rolled(spark, tables_dir))


def alert_limit_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per limit and symbol: alerts that limit would raise."""
    return alerts.alert_limit_sweep(_rolled(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive above-limit steps per symbol."""
    return alerts.alert_episodes(_rolled(spark, tables_dir)).select(
        "Symbol", "episode_start", "episode_end", "alerts", "peak_notional",
        "peak_order_count")


# Stream profile and integrity.

def _bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.bind_envelopes(_records(spark, tables_dir)).where("is_object")


def message_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and tag-35 text: records and distinct messages."""
    return profile.message_type_counts(_bound(spark, tables_dir))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: occurrences, records carrying it, records repeating it."""
    return profile.tag_frequency(_bound(spark, tables_dir))


def message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipped message exploded into its fields."""
    return profile.message_fields(_bound(spark, tables_dir))


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that break a framing rule, with the first rule broken."""
    return profile.validate_messages(_bound(spark, tables_dir))


def session_minute_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and minute: messages, new orders, characters."""
    return profile.session_minute_throughput(_bound(spark, tables_dir))


def sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing tag-34 ranges per session and sender."""
    return lineage.sequence_gaps(_bound(spark, tables_dir))


def unanswered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that never got a fill or reject in their session."""
    return lineage.unanswered_orders(_bound(spark, tables_dir))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills and rejects pointing at no order of their session."""
    return lineage.orphan_replies(_bound(spark, tables_dir))


def fill_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose echoed order fields differ from the order."""
    return lineage.fill_mismatch(_bound(spark, tables_dir))


def reject_rate_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: orders, fills, rejects and the reject share."""
    return lineage.reject_rate_by_session(_bound(spark, tables_dir))


def reply_latency_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: order-to-reply latency statistics in ms."""
    return lineage.reply_latency_by_session(_bound(spark, tables_dir))


def order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipped order with its fill or reject and when that came."""
    return outcomes.order_outcomes(_bound(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logging run's messages, running time and reject share beside what it was asked for."""
    return outcomes.run_report(_bound(spark, tables_dir), read_table(spark, tables_dir, "fix_sessions"))


# Delivery.

def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stream record, redelivered copies removed."""
    return delivery.dedupe_records(_records(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: consumer replays and producer retries."""
    return delivery.redelivery_report(rec.bind_envelopes(_records(spark, tables_dir)))


def late_records(spark: SparkSession, tables_dir: str, bound_ms: int = 60_000) -> DataFrame:
    """Records that arrived long after, or before, their log time."""
    return delivery.late_records(_bound(spark, tables_dir), bound_ms)


def upsert_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded table after upserting every record by its stream key."""
    table = fresh_work_dir(spark, "upsert_decoded")
    jobs.upsert_decoded(spark, _records(spark, tables_dir), table)
    return jobs.read_upserted(spark, table).drop("sequence_range")


# Sessions, files and logs.

def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: time range, message count, rate and sizes."""
    return stats.session_stats(_bound(spark, tables_dir))


def file_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept log file: session statistics and true size."""
    return stats.file_session_stats(read_table(spark, tables_dir, "fix_log_lines"))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept log file: line counts, headers, short lines, time range,
    rotation and a cut last line."""
    return stats.file_inventory(read_table(spark, tables_dir, "fix_log_lines"))


def scan_logs(spark: SparkSession, tables_dir: str, folder: str = "/tmp",
              name_glob: str = "fix.log.*") -> DataFrame:
    """Lines of the log files in a folder whose name matches a glob."""
    lines = lines_in_folder(read_table(spark, tables_dir, "fix_log_lines"), folder, name_glob)
    return lines.select("file_name", "line_number", "value")


def restore_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: each distinct shipped line once, ranked in log order."""
    return logbook.restore_log_lines(_bound(spark, tables_dir))


def write_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: each distinct kept log line once, ranked in log order."""
    return logbook.clean_log_lines(read_table(spark, tables_dir, "fix_log_lines"))


# Symbols and market reports.

def load_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol list read from the raw symbol CSV lines."""
    return symbols_src.load_symbols(read_table(spark, tables_dir, "tickers"))


def symbol_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols loaded, repeats included, and distinct tickers."""
    return symbols_src.symbol_count(load_symbols(spark, tables_dir))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded symbols that are not on the symbol list."""
    return market.unknown_symbols(_decoded(spark, tables_dir), load_symbols(spark, tables_dir))


def top_symbols_by_notional(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k symbols with the most new-order gross notional."""
    return market.top_symbols_by_notional(_decoded(spark, tables_dir), k)


def approx_distinct_sessions_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: sketch estimate of distinct sending sessions."""
    return market.approx_distinct_sessions_by_symbol(_decoded(spark, tables_dir))


def approx_rolling_notional_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: approximate quantiles of trailing-minute notional."""
    return market.approx_rolling_notional_quantiles(_rolled(spark, tables_dir))


def approx_top_symbols(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least a share of all new orders."""
    return market.approx_top_symbols(_decoded(spark, tables_dir), share)


def notional_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute: orders, quantity and gross/buy/sell notional."""
    return market.notional_per_minute(decode.new_orders(_decoded(spark, tables_dir)))


def net_filled_by_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and date: filled quantity and notional by side and net."""
    return market.net_filled_by_symbol_day(_decoded(spark, tables_dir))


def records_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped new-order messages turned back into typed order rows."""
    bound = _bound(spark, tables_dir).withColumn("raw_message", F.col("fixlog_message"))
    return market.records_to_orders(decode.decode_messages(bound, keep=("raw_message",)))


# Blotter, encoding and synthesis.

def _orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fix_orders")


def blotter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each blotter order breaks."""
    return blotter.blotter_rule_breaks(_orders_table(spark, tables_dir),
                                       load_symbols(spark, tables_dir))


def blotter_gross_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-minute gross-notional alerts on the typed blotter."""
    return blotter.blotter_gross_alerts(_orders_table(spark, tables_dir))


def orders_to_fix_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blotter encoded as FIX log lines, order then fill."""
    orders = _orders_table(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("side").isNotNull())
    lines = encode.encode_orders(orders.dropDuplicates(["order_id"]))
    return lines.select("session", "log_time", "line")


def session_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: session tag and client and broker identities."""
    return synth.session_identity(read_table(spark, tables_dir, "fix_sessions"))


def number_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run ordinal of each blotter order, compared with its seq."""
    return synth.number_messages(_orders_table(spark, tables_dir))


def inject_rejects(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Fill or reject for each blotter order at its run's reject rate."""
    return synth.inject_rejects(_orders_table(spark, tables_dir),
                                read_table(spark, tables_dir, "fix_sessions"), seed)


def generate_orders(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Synthetic orders for every listed run."""
    return synth.generate_orders(read_table(spark, tables_dir, "fix_sessions"),
                                 load_symbols(spark, tables_dir), seed)


def generate_orders_by_count(spark: SparkSession, tables_dir: str, seed: int = 0, count: int = 3) -> DataFrame:
    """So many synthetic orders for every run, whatever its length."""
    return synth.generate_orders(read_table(spark, tables_dir, "fix_sessions"),
                                 symbols_src.load_symbols(read_table(spark, tables_dir, "tickers")), seed, count=count)


def generate_orders_per_symbol(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """One synthetic order for each symbol of every run's list."""
    return synth.generate_orders(read_table(spark, tables_dir, "fix_sessions"),
                                 symbols_src.load_symbols(read_table(spark, tables_dir, "tickers")), seed, each_symbol=True)


def generate_logs(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Synthetic FIX log lines for every listed run."""
    lines = synth.generate_logs(read_table(spark, tables_dir, "fix_sessions"),
                                load_symbols(spark, tables_dir), seed)
    return lines.select("session", "log_time", "line")


# Shipping.

def archive_by_log_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records archived by log date: the archive's manifest."""
    path = fresh_work_dir(spark, "archive")
    archive.archive_decoded(_records(spark, tables_dir), path)
    return archive.archive_manifest(archive.read_archive(spark, path))


def shipping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept log lines that never reached the stream, or reached it altered."""
    return archive.shipping_audit(read_table(spark, tables_dir, "fix_log_lines"), _records(spark, tables_dir))


def route_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log line sent to every flow whose pattern matches its file."""
    sent = flows.route(read_table(spark, tables_dir, "fix_log_lines"), read_table(spark, tables_dir, "shipper_flows"))
    return sent.select("destination", "path", "line_number", "payload")


def ship_log_files(spark: SparkSession, tables_dir: str, flow_id: int = 1,
                   n_shards: int = 8) -> DataFrame:
    """Kept log lines shipped as JSON records by one converting flow."""
    flow = flows.flow_by_id(read_table(spark, tables_dir, "shipper_flows"), flow_id)
    return flows.ship_lines(read_table(spark, tables_dir, "fix_log_lines"), flow, n_shards)


def session_symbol_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: gross new-order notional and the share in its top symbol."""
    return market.session_symbol_concentration(_decoded(spark, tables_dir))
