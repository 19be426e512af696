"""Which DuckDB statement states each query's result."""

from tapewatch.plans import duckdb_sql as sql
from tapewatch.plans import queries as q

PAIRS = {
    "gross_notional_alerts": (q.gross_notional_alerts, sql.GROSS_NOTIONAL_ALERTS_SQL),
    "scan_envelopes": (q.scan_envelopes, sql.SCAN_ENVELOPES_SQL),
    "decode_records": (q.decode_records, sql.DECODED_RECORDS_SQL),
    "new_orders": (q.new_orders, sql.NEW_ORDERS_SQL),
    "rolling_gross": (q.rolling_gross, sql.ROLLING_GROSS_SQL),
    "alert_latency": (q.alert_latency, sql.ALERT_LATENCY_SQL),
    "late_alerts": (q.late_alerts, sql.LATE_ALERTS_SQL),
    "alert_contributors": (q.alert_contributors, sql.ALERT_CONTRIBUTORS_SQL),
    "alerts_by_session": (q.alerts_by_session, sql.ALERTS_BY_SESSION_SQL),
    "alert_counts_by_symbol": (q.alert_counts_by_symbol, sql.ALERT_COUNTS_BY_SYMBOL_SQL),
    "peak_rolling_notional": (q.peak_rolling_notional, sql.PEAK_ROLLING_NOTIONAL_SQL),
    "alert_limit_sweep": (q.alert_limit_sweep, sql.ALERT_LIMIT_SWEEP_SQL),
    "alert_episodes": (q.alert_episodes, sql.ALERT_EPISODES_SQL),
    "extract_tag": (q.extract_tag, sql.EXTRACT_TAG_SQL),
    "quarantine_bad_records": (q.quarantine_bad_records, sql.QUARANTINE_SQL),
    "decode_log_lines": (q.decode_log_lines, sql.DECODE_LOG_LINES_SQL),
    "log_file_alerts": (q.log_file_alerts, sql.LOG_FILE_ALERTS_SQL),
    "alerts_by_arrival_time": (q.alerts_by_arrival_time, sql.ALERTS_BY_ARRIVAL_TIME_SQL),
    "message_type_counts": (q.message_type_counts, sql.MESSAGE_TYPE_COUNTS_SQL),
    "tag_frequency": (q.tag_frequency, sql.TAG_FREQUENCY_SQL),
    "message_fields": (q.message_fields, sql.MESSAGE_FIELDS_SQL),
    "top_symbols_by_notional": (q.top_symbols_by_notional, sql.TOP_SYMBOLS_BY_NOTIONAL_SQL),
    "session_minute_throughput": (q.session_minute_throughput,
                                  sql.SESSION_MINUTE_THROUGHPUT_SQL),
    "redelivery_report": (q.redelivery_report, sql.REDELIVERY_REPORT_SQL),
    "load_symbols": (q.load_symbols, sql.LOAD_SYMBOLS_SQL),
    "symbol_count": (q.symbol_count, sql.SYMBOL_COUNT_SQL),
    "unknown_symbols": (q.unknown_symbols, sql.UNKNOWN_SYMBOLS_SQL),
    "upsert_decoded": (q.upsert_decoded, sql.UPSERT_DECODED_SQL),
    "dedupe_records": (q.dedupe_records, sql.DEDUPE_RECORDS_SQL),
    "scan_logs": (q.scan_logs, sql.SCAN_LOGS_SQL),
    "late_records": (q.late_records, sql.LATE_RECORDS_SQL),
    "sequence_gaps": (q.sequence_gaps, sql.SEQUENCE_GAPS_SQL),
    "unanswered_orders": (q.unanswered_orders, sql.UNANSWERED_ORDERS_SQL),
    "orphan_replies": (q.orphan_replies, sql.ORPHAN_REPLIES_SQL),
    "fill_mismatch": (q.fill_mismatch, sql.FILL_MISMATCH_SQL),
    "reject_rate_by_session": (q.reject_rate_by_session, sql.REJECT_RATE_BY_SESSION_SQL),
    "reply_latency_by_session": (q.reply_latency_by_session, sql.REPLY_LATENCY_BY_SESSION_SQL),
    "order_outcomes": (q.order_outcomes, sql.ORDER_OUTCOMES_SQL),
    "run_report": (q.run_report, sql.RUN_REPORT_SQL),
    "session_stats": (q.session_stats, sql.SESSION_STATS_SQL),
    "file_session_stats": (q.file_session_stats, sql.FILE_SESSION_STATS_SQL),
    "file_inventory": (q.file_inventory, sql.FILE_INVENTORY_SQL),
    "restore_log_files": (q.restore_log_files, sql.RESTORE_LOG_FILES_SQL),
    "write_logs": (q.write_logs, sql.WRITE_LOGS_SQL),
    "session_identity": (q.session_identity, sql.SESSION_IDENTITY_SQL),
    "number_messages": (q.number_messages, sql.NUMBER_MESSAGES_SQL),
    "blotter_quality": (q.blotter_quality, sql.BLOTTER_QUALITY_SQL),
    "blotter_gross_alerts": (q.blotter_gross_alerts, sql.BLOTTER_GROSS_ALERTS_SQL),
    "orders_to_fix_logs": (q.orders_to_fix_logs, sql.ORDERS_TO_FIX_LOGS_SQL),
    "records_to_orders": (q.records_to_orders, sql.RECORDS_TO_ORDERS_SQL),
    "notional_per_minute": (q.notional_per_minute, sql.NOTIONAL_PER_MINUTE_SQL),
    "net_filled_by_symbol_day": (q.net_filled_by_symbol_day, sql.NET_FILLED_BY_SYMBOL_DAY_SQL),
    "validate_messages": (q.validate_messages, sql.VALIDATE_MESSAGES_SQL),
    "archive_by_log_date": (q.archive_by_log_date, sql.ARCHIVE_BY_LOG_DATE_SQL),
    "shipping_audit": (q.shipping_audit, sql.SHIPPING_AUDIT_SQL),
    "route_flows": (q.route_flows, sql.ROUTE_FLOWS_SQL),
    "session_symbol_concentration": (q.session_symbol_concentration,
                                     sql.SESSION_SYMBOL_CONCENTRATION_SQL),
}
