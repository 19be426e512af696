"""The queries restated in DuckDB SQL, as an independent statement of what
they return. Each constant runs over views named after the tables
(`fix_records`, `fix_log_lines`, `fix_orders`, `tickers`, ...).

They share a few CTEs: binding a record's JSON envelope, decoding the
message, and the rolling frame written as a plain SQL `RANGE` window.
"""

from __future__ import annotations

_BOUND = r"""
bound AS (
  SELECT r.*,
         CASE WHEN j IS NULL THEN NULL
              WHEN list_has_any(json_keys(j), ['fixlog_timestamp', 'fixlog_session', 'fixlog_message'])
              THEN 'fixlog'
              WHEN list_has_any(json_keys(j), ['timestamp', 'session', 'rawFix']) THEN 'legacy'
              ELSE 'none' END AS name_set
  FROM (SELECT *, CASE WHEN data <> '' AND json_valid(data) AND json_type(data::JSON) = 'OBJECT'
                       THEN data::JSON END AS j
        FROM fix_records) r
),
env_all AS (
  SELECT shard_id, sequence_number, arrival_ts, data, name_set, j IS NOT NULL AS is_object,
         CASE name_set WHEN 'fixlog' THEN j->>'fixlog_timestamp' WHEN 'legacy' THEN j->>'timestamp' END
           AS fixlog_timestamp,
         CASE name_set WHEN 'fixlog' THEN j->>'fixlog_session' WHEN 'legacy' THEN j->>'session' END
           AS fixlog_session,
         CASE name_set WHEN 'fixlog' THEN j->>'fixlog_message' WHEN 'legacy' THEN j->>'rawFix' END
           AS fixlog_message
  FROM bound
),
env AS (SELECT * FROM env_all WHERE is_object)"""


def _decode_from(source: str, keep: str) -> str:
    return rf"""
tags AS (
  SELECT {keep} fixlog_timestamp, fixlog_session, fixlog_message,
         nullif(regexp_extract(fixlog_message, '\|35=([0-9A-Za-z])\|', 1), '') AS t35,
         nullif(regexp_extract(fixlog_message, '\|55=([A-Z.]+)\|', 1), '') AS t55,
         nullif(regexp_extract(fixlog_message, '\|58=([A-Za-z.]+)\|', 1), '') AS t58,
         nullif(regexp_extract(fixlog_message, '\|38=([0-9]+)\|', 1), '') AS t38,
         nullif(regexp_extract(fixlog_message, '\|44=([0-9]*\.*[0-9]*)\|', 1), '') AS t44,
         nullif(regexp_extract(fixlog_message, '\|54=([0-9A-Z])\|', 1), '') AS t54
  FROM {source}
),
decoded AS (
  SELECT {keep}
         CASE t35 WHEN 'D' THEN 'NewOrderSingle' WHEN '8' THEN 'Execution'
                  WHEN 'j' THEN 'BusinessReject' ELSE 'Other' END AS MessageType,
         t55 AS Symbol, t58 AS Text,
         TRY_CAST(t38 AS INTEGER) AS Quantity,
         TRY_CAST(t44 AS DECIMAL(18,2)) AS Price,
         TRY_CAST(TRY_CAST(t44 AS DECIMAL(18,2)) * TRY_CAST(t38 AS INTEGER) AS DECIMAL(18,2)) AS Notional,
         CASE t54 WHEN '1' THEN 'Buy' WHEN '2' THEN 'Sell' ELSE 'Other' END AS Side,
         CASE t54 WHEN '1' THEN 1 WHEN '2' THEN -1 END AS SideSign,
         left(fixlog_session, 512) AS fixlog_session,
         left(fixlog_message, 512) AS fixlog_message,
         left(fixlog_timestamp, 32) AS fixlog_timestamp_cut,
         fixlog_timestamp AS fixlog_timestamp_raw
  FROM tags
)"""


_LOG_TIME = (r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:"
             r"[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}') THEN TRY_CAST({c} AS TIMESTAMP) END")


def log_time(c: str) -> str:
    """SQL parsing a log-format time, NULL unless it is exactly that format."""
    return _LOG_TIME.format(c=c)


_DECODED_RECORDS = "WITH " + _BOUND + "," + _decode_from(
    "env", "shard_id, sequence_number, arrival_ts,")

_ROLLED = _DECODED_RECORDS + f""",
orders AS (
  SELECT *, {log_time('fixlog_timestamp_raw')} AS event_time
  FROM decoded WHERE MessageType = 'NewOrderSingle'
),
rolled AS (
  SELECT Symbol, event_time, fixlog_session, fixlog_message,
         CAST(SUM(Quantity) OVER w AS BIGINT) AS TotalGrossQuantity,
         CAST(SUM(Notional) OVER w AS DECIMAL(28,2)) AS TotalGrossNotional,
         CAST(COUNT(*) OVER w AS BIGINT) AS TotalGrossOrderCount
  FROM orders WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY Symbol ORDER BY event_time
               RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
)"""

_ALERT_SELECT = """
SELECT left(Symbol, 32) AS TotalGrossNotionalSymbol,
       TRY_CAST(TotalGrossQuantity AS INTEGER) AS TotalGrossQuantity,
       TRY_CAST(TotalGrossNotional AS DECIMAL(18,2)) AS TotalGrossNotional,
       TRY_CAST(TotalGrossOrderCount AS INTEGER) AS TotalGrossOrderCount,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp
FROM rolled WHERE TotalGrossNotional > 1000000000.00"""

SCAN_ENVELOPES_SQL = "WITH " + _BOUND + """
SELECT shard_id, sequence_number, arrival_ts, name_set, fixlog_timestamp, fixlog_session,
       fixlog_message
FROM env"""

DECODED_RECORDS_SQL = _DECODED_RECORDS + """
SELECT MessageType, Symbol, Text, Quantity, Price, Notional, Side, SideSign,
       fixlog_session, fixlog_message, fixlog_timestamp_cut AS fixlog_timestamp
FROM decoded"""

NEW_ORDERS_SQL = _ROLLED + """
SELECT Symbol, Quantity, Price, Notional, Side, SideSign, fixlog_session, fixlog_message,
       fixlog_timestamp_cut AS fixlog_timestamp, event_time
FROM orders"""

ROLLING_GROSS_SQL = _ROLLED + """
SELECT * FROM rolled"""

GROSS_NOTIONAL_ALERTS_SQL = _ROLLED + _ALERT_SELECT

ALERTS_BY_SESSION_SQL = _ROLLED + """
SELECT fixlog_session, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE TotalGrossNotional > 1000000000.00) AS alerting_orders,
       (COUNT(*) FILTER (WHERE TotalGrossNotional > 1000000000.00)) / COUNT(*) AS share,
       COUNT(DISTINCT Symbol) FILTER (WHERE TotalGrossNotional > 1000000000.00) AS symbols
FROM rolled GROUP BY fixlog_session"""

ALERT_COUNTS_BY_SYMBOL_SQL = _ROLLED + """
SELECT Symbol, COUNT(*) AS alerts, MIN(event_time) AS first_alert, MAX(event_time) AS last_alert,
       MAX(TotalGrossNotional) AS max_notional
FROM rolled WHERE TotalGrossNotional > 1000000000.00 GROUP BY Symbol"""

PEAK_ROLLING_NOTIONAL_SQL = _ROLLED + """
SELECT Symbol, MAX(TotalGrossNotional) AS peak_notional,
       MIN(event_time) FILTER (WHERE TotalGrossNotional = peak) AS peak_time,
       MAX(TotalGrossOrderCount) AS peak_order_count, COUNT(*) AS orders
FROM (SELECT *, MAX(TotalGrossNotional) OVER (PARTITION BY Symbol) AS peak FROM rolled)
GROUP BY Symbol"""

ALERT_LIMIT_SWEEP_SQL = _ROLLED + """
SELECT l.lim AS "limit", Symbol,
       COUNT(*) FILTER (WHERE TotalGrossNotional > l.lim) AS alerts,
       COUNT(*) AS orders,
       (COUNT(*) FILTER (WHERE TotalGrossNotional > l.lim)) / COUNT(*) AS share
FROM rolled,
     (SELECT CAST(unnest([500000000, 1000000000, 2000000000, 5000000000]) AS DECIMAL(18,2)) AS lim) l
GROUP BY l.lim, Symbol
HAVING COUNT(*) FILTER (WHERE TotalGrossNotional > l.lim) > 0"""

ALERT_EPISODES_SQL = _ROLLED + """,
steps AS (
  SELECT Symbol, event_time, COUNT(*) AS n, MAX(TotalGrossNotional) AS notional,
         MAX(TotalGrossOrderCount) AS order_count,
         coalesce(MAX(TotalGrossNotional) > 1000000000.00, false) AS above
  FROM rolled GROUP BY Symbol, event_time
),
marked AS (
  SELECT *, SUM(CASE WHEN above AND NOT coalesce(prev_above, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY Symbol ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS episode
  FROM (SELECT *, LAG(above) OVER (PARTITION BY Symbol ORDER BY event_time) AS prev_above FROM steps)
)
SELECT Symbol, MIN(event_time) AS episode_start, MAX(event_time) AS episode_end,
       SUM(n) AS alerts, MAX(notional) AS peak_notional, MAX(order_count) AS peak_order_count
FROM marked WHERE above GROUP BY Symbol, episode"""


# Helpers for field extraction in the statements below.
def _tag(tag: str, pattern: str, col: str = "fixlog_message") -> str:
    return rf"nullif(regexp_extract({col}, '\|{tag}=({pattern})\|', 1), '')"


def _field(tag: str, col: str = "fixlog_message") -> str:
    return (f"CASE WHEN strpos({col}, '|{tag}=') > 0 "
            f"THEN split_part(split_part({col}, '|{tag}=', 2), '|', 1) END")


_ENV = "WITH " + _BOUND

EXTRACT_TAG_SQL = _ENV + f"""
SELECT shard_id, sequence_number, {_tag('55', '[A-Z.]+')} AS value FROM env"""

QUARANTINE_SQL = _ENV + f"""
SELECT shard_id, sequence_number, arrival_ts,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN name_set = 'none' THEN 'no_envelope'
            WHEN fixlog_message IS NULL THEN 'null_message'
            WHEN fixlog_session IS NULL THEN 'null_session'
            WHEN {log_time('fixlog_timestamp')} IS NULL THEN 'bad_time' END AS reason,
       data
FROM env_all WHERE reason IS NOT NULL"""

_LOG_ENV = r"""
lines_env AS (
  SELECT path, line_number, value,
         split_part(value, ' ', 1) AS fixlog_timestamp,
         CASE WHEN strpos(value, ' ') > 0 THEN split_part(value, ' ', 2) END AS fixlog_session,
         CASE WHEN length(value) - length(replace(value, ' ', '')) >= 2
              THEN substr(value, length(split_part(value, ' ', 1)) + length(split_part(value, ' ', 2)) + 3)
              END AS fixlog_message
  FROM fix_log_lines
)"""

DECODE_LOG_LINES_SQL = "WITH " + _LOG_ENV + "," + _decode_from("lines_env", "path, line_number,") + """
SELECT path, line_number, MessageType, Symbol, Text, Quantity, Price, Notional, Side, SideSign,
       fixlog_session, fixlog_message, fixlog_timestamp_cut AS fixlog_timestamp
FROM decoded"""

LOG_FILE_ALERTS_SQL = ("WITH " + _LOG_ENV.replace("FROM fix_log_lines",
                                                  r"FROM fix_log_lines WHERE regexp_full_match(path, '/tmp/fix\.log\..*')")
                       + "," + _decode_from("lines_env", "") + f""",
orders AS (
  SELECT *, {log_time('fixlog_timestamp_raw')} AS event_time
  FROM decoded WHERE MessageType = 'NewOrderSingle'
),
rolled AS (
  SELECT Symbol, event_time,
         CAST(SUM(Quantity) OVER w AS BIGINT) AS TotalGrossQuantity,
         CAST(SUM(Notional) OVER w AS DECIMAL(28,2)) AS TotalGrossNotional,
         CAST(COUNT(*) OVER w AS BIGINT) AS TotalGrossOrderCount
  FROM orders WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY Symbol ORDER BY event_time
               RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
)""" + _ALERT_SELECT)

ALERTS_BY_ARRIVAL_TIME_SQL = _DECODED_RECORDS + """,
rolled AS (
  SELECT Symbol, arrival_ts AS event_time,
         CAST(SUM(Quantity) OVER w AS BIGINT) AS TotalGrossQuantity,
         CAST(SUM(Notional) OVER w AS DECIMAL(28,2)) AS TotalGrossNotional,
         CAST(COUNT(*) OVER w AS BIGINT) AS TotalGrossOrderCount
  FROM decoded WHERE MessageType = 'NewOrderSingle'
  WINDOW w AS (PARTITION BY Symbol ORDER BY arrival_ts
               RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
)""" + _ALERT_SELECT

_ARRIVED = _ROLLED + """,
watermarked AS (
  SELECT *, coalesce(event_time < MAX(event_time) OVER (ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
                     - INTERVAL 60 SECONDS, false) AS late
  FROM orders WHERE event_time IS NOT NULL
),
framed AS (
  SELECT Symbol, event_time, late, MAX(arrival_ts) OVER w AS completed_ts, CAST(SUM(Notional) OVER w AS DECIMAL(28,2)) AS full_notional,
         CAST(SUM(CASE WHEN NOT late THEN Notional END) OVER w AS DECIMAL(28,2)) AS on_time_notional
  FROM watermarked
  WINDOW w AS (PARTITION BY Symbol ORDER BY event_time RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
)"""

ALERT_LATENCY_SQL = _ARRIVED + """
SELECT Symbol, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp, completed_ts,
       CAST(floor((epoch_us(completed_ts) - epoch_us(event_time)) / 1000) AS BIGINT) AS latency_ms
FROM framed WHERE full_notional > 1000000000.00"""

LATE_ALERTS_SQL = _ARRIVED + """
SELECT Symbol, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp, late AS order_late, on_time_notional, full_notional, completed_ts
FROM framed WHERE full_notional > 1000000000.00 AND (late OR coalesce(on_time_notional, 0) <= 1000000000.00)"""

ALERT_CONTRIBUTORS_SQL = _ROLLED + """,
frames AS (SELECT DISTINCT Symbol, event_time, TotalGrossNotional AS whole FROM rolled WHERE TotalGrossNotional > 1000000000.00)
SELECT f.Symbol, strftime(f.event_time, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp, o.fixlog_session, COUNT(*) AS orders,
       CAST(SUM(o.Notional) AS DECIMAL(28,2)) AS notional, CAST(SUM(o.Notional) AS DOUBLE) / CAST(f.whole AS DOUBLE) AS share
FROM frames f JOIN orders o ON o.Symbol IS NOT DISTINCT FROM f.Symbol AND o.event_time BETWEEN f.event_time - INTERVAL 60 SECONDS AND f.event_time
GROUP BY f.Symbol, f.event_time, f.whole, o.fixlog_session"""

MESSAGE_TYPE_COUNTS_SQL = _ENV + f"""
SELECT fixlog_session, {_tag('35', '[^|]+')} AS msg_type, COUNT(*) AS records,
       COUNT(DISTINCT fixlog_message) AS messages
FROM env WHERE fixlog_message IS NOT NULL GROUP BY ALL"""

TAG_FREQUENCY_SQL = _ENV + """,
f AS (SELECT row_number() OVER () AS rid, fixlog_message FROM env WHERE fixlog_message IS NOT NULL),
p AS (SELECT rid, unnest(string_split(fixlog_message, '|')) AS piece FROM f),
t AS (SELECT rid, split_part(piece, '=', 1) AS tag FROM p WHERE piece <> '' AND strpos(piece, '=') > 0),
c AS (SELECT rid, tag, COUNT(*) AS n FROM t GROUP BY rid, tag)
SELECT tag, SUM(n) AS occurrences, COUNT(*) AS records, COUNT(*) FILTER (WHERE n > 1) AS repeated
FROM c GROUP BY tag"""

MESSAGE_FIELDS_SQL = _ENV + """,
f AS (SELECT shard_id, sequence_number, string_split(fixlog_message, '|') AS parts
      FROM env WHERE fixlog_message IS NOT NULL),
g AS (SELECT shard_id, sequence_number,
             CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS parts
      FROM f),
u AS (SELECT shard_id, sequence_number, unnest(parts) AS piece,
             unnest(range(1, len(parts) + 1)) AS position FROM g)
SELECT shard_id, sequence_number, CAST(position AS INTEGER) AS position,
       CASE WHEN strpos(piece, '=') > 0 THEN split_part(piece, '=', 1) END AS tag,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE piece END
         AS value
FROM u"""

TOP_SYMBOLS_BY_NOTIONAL_SQL = _DECODED_RECORDS + """,
per AS (SELECT Symbol, COUNT(*) AS orders,
               CAST(coalesce(SUM(Notional), 0) AS DECIMAL(28,2)) AS gross_notional
        FROM decoded WHERE MessageType = 'NewOrderSingle' AND Symbol IS NOT NULL GROUP BY Symbol)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gross_notional DESC, Symbol ASC) AS INTEGER) AS rank,
         Symbol, orders, gross_notional FROM per)
WHERE rank <= 10"""

SESSION_MINUTE_THROUGHPUT_SQL = _ENV + f"""
SELECT fixlog_session, date_trunc('minute', t) AS minute_start, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE {_tag('35', '[^|]+')} = 'D') AS orders,
       SUM(length(fixlog_message)) AS chars
FROM (SELECT *, {log_time('fixlog_timestamp')} AS t FROM env
      WHERE fixlog_session IS NOT NULL AND fixlog_message IS NOT NULL)
WHERE t IS NOT NULL GROUP BY ALL"""

REDELIVERY_REPORT_SQL = _ENV + """
SELECT fixlog_session, COUNT(*) AS rows,
       COUNT(DISTINCT (shard_id, sequence_number)) AS records, COUNT(DISTINCT data) AS payloads,
       rows - records AS replays, records - payloads AS retries
FROM env_all GROUP BY fixlog_session"""

_SYMBOLS = """
symbols AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS symbol_idx, line_no, ticker
  FROM (SELECT line_no, split_part(line, ',', 1) AS ticker FROM tickers)
  WHERE ticker <> '' AND ticker <> 'Symbol'
)"""

LOAD_SYMBOLS_SQL = "WITH " + _SYMBOLS + " SELECT * FROM symbols"

SYMBOL_COUNT_SQL = "WITH " + _SYMBOLS + """
SELECT COUNT(*) AS symbols, COUNT(DISTINCT ticker) AS distinct_symbols FROM symbols"""

UNKNOWN_SYMBOLS_SQL = _DECODED_RECORDS + "," + _SYMBOLS + """
SELECT Symbol, COUNT(*) AS orders, COUNT(DISTINCT fixlog_session) AS sessions,
       MIN(fixlog_timestamp_cut) AS first_seen
FROM decoded WHERE MessageType = 'NewOrderSingle' AND Symbol IS NOT NULL
  AND Symbol NOT IN (SELECT ticker FROM symbols)
GROUP BY Symbol"""

UPSERT_DECODED_SQL = _DECODED_RECORDS + """
SELECT DISTINCT shard_id, sequence_number, MessageType, Symbol, Text, Quantity, Price, Notional,
       Side, SideSign, fixlog_session, fixlog_message, fixlog_timestamp_cut AS fixlog_timestamp
FROM decoded"""

DEDUPE_RECORDS_SQL = """
SELECT DISTINCT sequence_number, shard_id, partition_key, arrival_ts, data FROM fix_records"""

SCAN_LOGS_SQL = r"""
SELECT substr(path, 6) AS file_name, line_number, value FROM fix_log_lines
WHERE starts_with(path, '/tmp/') AND strpos(substr(path, 6), '/') = 0
  AND regexp_full_match(substr(path, 6), 'fix\.log\..*')"""

LATE_RECORDS_SQL = _ENV + f""",
t AS (SELECT *, {log_time('fixlog_timestamp')} AS event_time FROM env)
SELECT shard_id, sequence_number, fixlog_session, event_time, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(event_time)) / 1000.0) AS BIGINT) AS lag_ms
FROM t WHERE event_time IS NOT NULL AND (lag_ms > 60000 OR lag_ms < 0)"""

SEQUENCE_GAPS_SQL = _ENV + f""",
s AS (SELECT DISTINCT fixlog_session, {_tag('49', '[^|]*')} AS sender,
             TRY_CAST({_tag('34', '[0-9]+')} AS BIGINT) AS seq
      FROM env WHERE fixlog_message IS NOT NULL AND fixlog_session IS NOT NULL),
l AS (SELECT *, lag(seq) OVER (PARTITION BY fixlog_session, sender ORDER BY seq) AS prev
      FROM s WHERE sender IS NOT NULL AND seq IS NOT NULL)
SELECT fixlog_session, sender, coalesce(prev + 1, 1) AS first_missing, seq - 1 AS last_missing
FROM l WHERE seq > coalesce(prev + 1, 1)"""

_IDS = f""",
m AS (SELECT fixlog_session, fixlog_timestamp, {_tag('35', '[^|]+')} AS typ,
             {_tag('11', '[^|]*')} AS clordid, {_tag('41', '[^|]*')} AS orig
      FROM env WHERE fixlog_message IS NOT NULL AND fixlog_session IS NOT NULL)"""

UNANSWERED_ORDERS_SQL = _ENV + _IDS + """,
o AS (SELECT fixlog_session, clordid, MIN(fixlog_timestamp) AS order_time, COUNT(*) AS copies
      FROM m WHERE typ = 'D' AND clordid IS NOT NULL GROUP BY ALL)
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.typ IN ('8', 'j') AND m.orig = o.clordid
                    AND m.fixlog_session = o.fixlog_session)"""

ORPHAN_REPLIES_SQL = _ENV + _IDS + """,
r AS (SELECT fixlog_session, orig AS origclordid,
             first(typ ORDER BY fixlog_timestamp ASC NULLS LAST, typ ASC) AS reply_type,
             COUNT(*) AS replies
      FROM m WHERE typ IN ('8', 'j') AND orig IS NOT NULL GROUP BY ALL)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.typ = 'D' AND m.clordid = r.origclordid
                    AND m.fixlog_session = r.fixlog_session)"""

FILL_MISMATCH_SQL = _ENV + f""",
m AS (SELECT fixlog_session AS session, {_field('35')} AS typ, {_field('11')} AS v11,
             {_field('41')} AS v41, {_field('38')} AS v38, {_field('44')} AS v44,
             {_field('54')} AS v54, {_field('55')} AS v55
      FROM env WHERE fixlog_message IS NOT NULL),
o AS (SELECT DISTINCT session, v11 AS clordid, v38, v44, v54, v55 FROM m WHERE typ = 'D'),
r AS (SELECT DISTINCT session, v41 AS clordid, typ AS reply_type, v38, v44, v54, v55
      FROM m WHERE typ IN ('8', 'j')),
p AS (SELECT o.session, o.clordid, r.reply_type,
             o.v38 AS o38, r.v38 AS r38, o.v44 AS o44, r.v44 AS r44,
             o.v54 AS o54, r.v54 AS r54, o.v55 AS o55, r.v55 AS r55
      FROM o JOIN r ON o.session = r.session AND o.clordid = r.clordid)
SELECT DISTINCT * FROM (
  SELECT session, clordid, reply_type, '38' AS tag, o38 AS order_value, r38 AS reply_value
  FROM p WHERE o38 IS DISTINCT FROM r38
  UNION ALL SELECT session, clordid, reply_type, '44', o44, r44 FROM p WHERE o44 IS DISTINCT FROM r44
  UNION ALL SELECT session, clordid, reply_type, '54', o54, r54 FROM p WHERE o54 IS DISTINCT FROM r54
  UNION ALL SELECT session, clordid, reply_type, '55', o55, r55 FROM p WHERE o55 IS DISTINCT FROM r55)"""

REJECT_RATE_BY_SESSION_SQL = _ENV + f""",
m AS (SELECT fixlog_session AS session, {_tag('35', '[^|]')} AS typ,
             {_tag('11', '[0-9]+')} AS v11, {_tag('41', '[0-9]+')} AS v41
      FROM env WHERE fixlog_session IS NOT NULL AND fixlog_message IS NOT NULL)
SELECT session, COUNT(DISTINCT v11) FILTER (WHERE typ = 'D') AS orders,
       COUNT(DISTINCT v41) FILTER (WHERE typ = '8') AS fills,
       COUNT(DISTINCT v41) FILTER (WHERE typ = 'j') AS rejects,
       CASE WHEN fills + rejects > 0 THEN rejects / (fills + rejects) END AS reject_share
FROM m WHERE typ IN ('D', '8', 'j') GROUP BY session"""

_TIMED_LINES = "WITH " + _BOUND + f""",
lines AS MATERIALIZED (
  SELECT DISTINCT fixlog_timestamp, fixlog_session, fixlog_message, {log_time('fixlog_timestamp')} AS t,
         fixlog_session AS session, fixlog_message AS whole
  FROM env WHERE t IS NOT NULL AND session IS NOT NULL AND whole IS NOT NULL),""" + _decode_from(
    "lines", "t, session, whole,")

ORDER_OUTCOMES_SQL = _TIMED_LINES + r""",
m AS (SELECT *, row_number() OVER () AS line, nullif(regexp_extract(whole, '\|11=([0-9]+)\|', 1), '') AS clordid,
             nullif(regexp_extract(whole, '\|41=([0-9]+)\|', 1), '') AS answers FROM decoded),
o AS (SELECT * FROM m WHERE MessageType = 'NewOrderSingle'),
r AS (SELECT m.session, m.answers, m.t, m.MessageType, max(o.t) AS order_t
      FROM m JOIN o ON m.session = o.session AND m.answers = o.clordid AND o.t <= m.t
      WHERE m.MessageType IN ('Execution', 'BusinessReject') GROUP BY ALL),
f AS (SELECT session, answers, order_t, min(t) AS reply_t,
             arg_min(MessageType, (t, MessageType = 'BusinessReject')) AS kind FROM r GROUP BY ALL)
SELECT o.session, o.clordid, o.t AS order_time, o.Symbol, o.Side, o.Quantity, o.Price,
       CASE f.kind WHEN 'Execution' THEN 'filled' WHEN 'BusinessReject' THEN 'rejected' ELSE 'open' END AS outcome,
       f.reply_t AS reply_time
FROM o LEFT JOIN f ON o.session = f.session AND o.clordid = f.answers AND o.t = f.order_t"""

RUN_REPORT_SQL = _TIMED_LINES + """,
own AS (SELECT d.whole, d.t, d.session, d.MessageType, arg_max(s.session_id, (s.started_at, s.session_id)) AS session_id
        FROM decoded d JOIN fix_sessions s ON s.pid || '@' || s.host = d.session AND s.started_at <= d.t GROUP BY ALL),
c AS (SELECT session_id, COUNT(*) AS messages, MAX(t) AS last_t,
             COUNT(*) FILTER (WHERE MessageType = 'NewOrderSingle') AS orders,
             COUNT(*) FILTER (WHERE MessageType = 'Execution') AS fills,
             COUNT(*) FILTER (WHERE MessageType = 'BusinessReject') AS rejects FROM own GROUP BY 1)
SELECT s.session_id, s.pid || '@' || s.host AS session, coalesce(messages, 0) AS messages,
       coalesce(orders, 0) AS orders, coalesce(fills, 0) AS fills, coalesce(rejects, 0) AS rejects,
       coalesce(s.minutes, 10) AS requested_minutes, epoch_us(last_t - s.started_at) / 1e6 AS ran_seconds,
       coalesce(s.reject_rate, 0) AS requested_rate,
       CASE WHEN fills + rejects > 0 THEN rejects / (fills + rejects) END AS reject_share
FROM fix_sessions s LEFT JOIN c USING (session_id)"""

REPLY_LATENCY_BY_SESSION_SQL = _ENV + _IDS.replace(
    "AS orig\n", f"AS orig, {log_time(_tag('52', '[^|]*'))} AS sent\n") + """,
p AS (SELECT fixlog_session, CASE WHEN typ = 'D' THEN clordid ELSE orig END AS id,
             MIN(sent) FILTER (WHERE typ = 'D') AS o, MIN(sent) FILTER (WHERE typ <> 'D') AS r
      FROM m WHERE typ IN ('D', '8', 'j') GROUP BY ALL),
q AS (SELECT *, CAST(floor((epoch_us(r) - epoch_us(o)) / 1000.0) AS BIGINT) AS ms
      FROM p WHERE id IS NOT NULL AND o IS NOT NULL AND r IS NOT NULL)
SELECT fixlog_session AS session, COUNT(*) AS pairs, MIN(ms) AS min_ms, AVG(ms) AS mean_ms,
       MAX(ms) AS max_ms
FROM q GROUP BY 1"""

SESSION_STATS_SQL = _ENV + f""",
t AS (SELECT *, {log_time('fixlog_timestamp')} AS t FROM env
      WHERE fixlog_session IS NOT NULL AND fixlog_message IS NOT NULL)
SELECT fixlog_session AS session, MIN(t) AS start_time, MAX(t) AS end_time,
       COUNT(*) AS total_msgs,
       (epoch_us(MAX(t)) - epoch_us(MIN(t))) / 1e6 AS total_seconds,
       CASE WHEN total_seconds > 0 THEN total_msgs / total_seconds END AS msgs_per_sec,
       SUM(length(fixlog_message) + 28) AS total_bytes,
       SUM(strlen(coalesce(fixlog_timestamp, '') || ' ' || fixlog_session || ' ' || fixlog_message) + 1)
         AS file_bytes,
       total_bytes / total_msgs AS avg_msg_size
FROM t GROUP BY 1"""

FILE_SESSION_STATS_SQL = "WITH " + _LOG_ENV + f""",
t AS (SELECT *, CASE WHEN fixlog_message IS NOT NULL THEN {log_time('fixlog_timestamp')} END AS t
      FROM lines_env)
SELECT path, COUNT(*) AS line_count,
       COUNT(DISTINCT fixlog_session) FILTER (WHERE fixlog_message IS NOT NULL) AS sessions,
       MIN(t) AS start_time, MAX(t) AS end_time,
       COUNT(*) FILTER (WHERE fixlog_message IS NOT NULL) AS total_msgs,
       (epoch_us(MAX(t)) - epoch_us(MIN(t))) / 1e6 AS total_seconds,
       CASE WHEN total_seconds > 0 THEN total_msgs / total_seconds END AS msgs_per_sec,
       SUM(length(fixlog_message) + 28) AS total_bytes,
       SUM(strlen(value) + 1) AS file_bytes,
       CASE WHEN total_msgs > 0 THEN total_bytes / total_msgs END AS avg_msg_size
FROM t GROUP BY path"""

FILE_INVENTORY_SQL = f"""
SELECT path, COUNT(*) AS rows, COUNT(DISTINCT line_number) AS lines, MAX(line_number) AS max_line,
       COUNT(DISTINCT line_number) FILTER (WHERE value = 'HEADER') AS header_lines,
       COUNT(DISTINCT line_number) FILTER (WHERE length(value) - length(replace(value, ' ', '')) < 2)
         AS short_lines,
       MIN({log_time("split_part(value, ' ', 1)")}) AS first_time,
       MAX({log_time("split_part(value, ' ', 1)")}) AS last_time,
       starts_with(split_part(path, '/', -1), 'fix.log.__') AS rotated,
       NOT ends_with(arg_max(value, line_number), '|') AS cut_last
FROM fix_log_lines GROUP BY path"""

_RANK_ORDER = (f"TRY_CAST({_tag('34', '[0-9]+', 'line')} AS DECIMAL(38,0)) ASC NULLS LAST, "
               f"CASE WHEN {_tag('35', '[^|]+', 'line')} = 'D' THEN 0 ELSE 1 END, line")

RESTORE_LOG_FILES_SQL = _ENV + f""",
l AS (SELECT DISTINCT fixlog_session AS session, fixlog_timestamp AS ts,
             fixlog_timestamp || ' ' || fixlog_session || ' ' || fixlog_message AS line
      FROM env WHERE fixlog_timestamp IS NOT NULL AND fixlog_session IS NOT NULL
        AND fixlog_message IS NOT NULL)
SELECT session, row_number() OVER (PARTITION BY session ORDER BY ts, {_RANK_ORDER}) AS rank, line
FROM l"""

WRITE_LOGS_SQL = "WITH " + _LOG_ENV + f""",
l AS (SELECT DISTINCT fixlog_session AS session, {log_time('fixlog_timestamp')} AS log_time,
             value AS line
      FROM lines_env WHERE fixlog_message IS NOT NULL)
SELECT session, row_number() OVER (PARTITION BY session ORDER BY log_time, {_RANK_ORDER}) AS rank,
       log_time, line
FROM l WHERE log_time IS NOT NULL"""

SESSION_IDENTITY_SQL = """
SELECT session_id, pid || '@' || host AS session, 'CLIENT_' || pid || '_' || host AS client_id,
       'BROKER_' || pid || '_' || host AS broker_id
FROM fix_sessions"""

NUMBER_MESSAGES_SQL = """
SELECT order_id, session_id, t0, seq, n, n = seq AS seq_matches FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY t0, order_id) AS n
  FROM (SELECT DISTINCT * FROM fix_orders))"""

BLOTTER_QUALITY_SQL = "WITH " + _SYMBOLS + """,
o AS (SELECT DISTINCT * FROM fix_orders),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY session_id, seq) AS same_seq FROM o)
SELECT order_id, session_id, rule FROM (
  SELECT order_id, session_id, 'no_symbol' AS rule FROM c WHERE symbol IS NULL
  UNION ALL SELECT order_id, session_id, 'unknown_symbol' FROM c
    WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT ticker FROM symbols)
  UNION ALL SELECT order_id, session_id, 'no_price' FROM c WHERE price IS NULL
  UNION ALL SELECT order_id, session_id, 'bad_price' FROM c WHERE price <= 0
  UNION ALL SELECT order_id, session_id, 'bad_quantity' FROM c WHERE quantity <= 0
  UNION ALL SELECT order_id, session_id, 'no_side' FROM c WHERE side IS NULL
  UNION ALL SELECT order_id, session_id, 'bad_side' FROM c WHERE side NOT IN (1, 2)
  UNION ALL SELECT order_id, session_id, 'repeated_seq' FROM c WHERE same_seq > 1)"""

BLOTTER_GROSS_ALERTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM fix_orders),
r AS (SELECT order_id, symbol, t0,
             SUM(quantity) OVER w AS q, SUM(price * quantity) OVER w AS n, COUNT(*) OVER w AS c
      FROM o WINDOW w AS (PARTITION BY symbol ORDER BY t0
                          RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW))
SELECT order_id, symbol AS TotalGrossNotionalSymbol, CAST(q AS BIGINT) AS TotalGrossQuantity,
       CAST(n AS DECIMAL(38,2)) AS TotalGrossNotional, CAST(c AS BIGINT) AS TotalGrossOrderCount,
       strftime(t0, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp
FROM r WHERE n > 1000000000.00"""

_MS = "'%Y-%m-%dT%H:%M:%S.%g'"

ORDERS_TO_FIX_LOGS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM fix_orders
           WHERE symbol IS NOT NULL AND price IS NOT NULL AND side IS NOT NULL),
b AS (SELECT pid || '@' || host AS session, seq, t0,
             strftime(t0 + INTERVAL 1 MILLISECOND, {_MS}) AS lt_o,
             strftime(t0 + INTERVAL 7 MILLISECOND, {_MS}) AS lt_r,
             '35=D|34=' || seq || '|49=CLIENT_' || pid || '_' || host || '|56=BROKER_' || pid || '_'
               || host || '|52=' || strftime(t0 + INTERVAL 1 MILLISECOND, {_MS}) || '|11='
               || printf('%010d', seq) || '|38=' || quantity || '|40=2|44=' || CAST(price AS VARCHAR)
               || '|54=' || side || '|55=' || symbol || '|59=0|58=NewOrderSingle|60='
               || strftime(t0, {_MS}) || '|' AS body_o,
             '35=8|34=' || seq || '|49=BROKER_' || pid || '_' || host || '|56=CLIENT_' || pid || '_'
               || host || '|52=' || strftime(t0 + INTERVAL 7 MILLISECOND, {_MS}) || '|37='
               || printf('%010d', seq) || '|41=' || printf('%010d', seq) || '|17='
               || printf('%010d', seq) || '|39=2|150=F|151=0|14=' || quantity || '|32=' || quantity
               || '|6=' || CAST(price AS VARCHAR) || '|31=' || CAST(price AS VARCHAR) || '|38='
               || quantity || '|40=2|44=' || CAST(price AS VARCHAR) || '|54=' || side || '|55='
               || symbol || '|59=0|58=ExecReportFilled|60='
               || strftime(t0 + INTERVAL 6 MILLISECOND, {_MS}) || '|' AS body_r
      FROM o)
SELECT session, lt_o AS log_time,
       lt_o || ' ' || session || ' 8=FIX4.4|9=' || length(body_o) || '|' || body_o || '10=000|' AS line
FROM b
UNION ALL
SELECT session, lt_r,
       lt_r || ' ' || session || ' 8=FIX4.4|9=' || length(body_r) || '|' || body_r || '10=000|'
FROM b"""

RECORDS_TO_ORDERS_SQL = _ENV + f""",
d AS (SELECT DISTINCT fixlog_session, fixlog_message FROM env
      WHERE fixlog_session IS NOT NULL AND {_tag('35', '[0-9A-Za-z]')} = 'D')
SELECT split_part(fixlog_session, '@', 1) AS pid,
       CASE WHEN strpos(fixlog_session, '@') > 0
            THEN substr(fixlog_session, strpos(fixlog_session, '@') + 1) END AS host,
       TRY_CAST({_tag('34', '[0-9]+')} AS BIGINT) AS seq,
       {log_time(_tag('60', '[^|]*'))} AS t0,
       {_tag('55', '[A-Z.]+')} AS symbol,
       TRY_CAST({_tag('38', '[0-9]+')} AS INTEGER) AS quantity,
       TRY_CAST({_tag('44', '[0-9]*\\.*[0-9]*')} AS DECIMAL(18,2)) AS price,
       TRY_CAST({_tag('54', '[0-9]')} AS INTEGER) AS side
FROM d"""

NOTIONAL_PER_MINUTE_SQL = _ROLLED + """
SELECT Symbol, date_trunc('minute', event_time) AS minute_start, COUNT(*) AS orders,
       SUM(Quantity) AS quantity, CAST(SUM(Notional) AS DECIMAL(28,2)) AS gross_notional,
       CAST(SUM(Notional) FILTER (WHERE Side = 'Buy') AS DECIMAL(28,2)) AS buy_notional,
       CAST(SUM(Notional) FILTER (WHERE Side = 'Sell') AS DECIMAL(28,2)) AS sell_notional
FROM orders WHERE event_time IS NOT NULL GROUP BY ALL"""

NET_FILLED_BY_SYMBOL_DAY_SQL = _DECODED_RECORDS + f""",
f AS (SELECT *, {log_time('fixlog_timestamp_raw')} AS t FROM decoded WHERE MessageType = 'Execution')
SELECT Symbol, CAST(t AS DATE) AS trade_date, COUNT(*) AS fills,
       SUM(Quantity) FILTER (WHERE SideSign = 1) AS bought_quantity,
       SUM(Quantity) FILTER (WHERE SideSign = -1) AS sold_quantity,
       SUM(SideSign * Quantity) AS net_quantity,
       CAST(SUM(Notional) AS DECIMAL(28,2)) AS gross_notional,
       CAST(SUM(SideSign * Notional) AS DECIMAL(28,2)) AS net_notional
FROM f WHERE t IS NOT NULL GROUP BY ALL"""

VALIDATE_MESSAGES_SQL = _ENV + r""",
v AS (SELECT *, string_split(substr(fixlog_message, 1, length(fixlog_message) - 1), '|') AS f
      FROM env WHERE fixlog_message IS NOT NULL)
SELECT shard_id, sequence_number, fixlog_session,
       CASE WHEN NOT ends_with(fixlog_message, '|') THEN 'no_final_pipe'
            WHEN NOT regexp_full_match(fixlog_message, '([0-9]+=[^|]+\|)+') THEN 'bad_field'
            WHEN NOT starts_with(fixlog_message, '8=FIX4.4|') THEN 'bad_version'
            WHEN NOT regexp_matches(fixlog_message, '^[^|]*\|9=[0-9]+\|') THEN 'no_length'
            WHEN NOT regexp_matches(fixlog_message, '^[^|]*\|[^|]*\|35=') THEN 'no_type'
            WHEN TRY_CAST(regexp_extract(fixlog_message, '^8=FIX4\.4\|9=([0-9]+)\|', 1) AS DECIMAL(38,0))
                 IS DISTINCT FROM (length(fixlog_message) - length(f[1]) - length(f[2]) - 2
                                   - length(f[len(f)]) - 1) THEN 'bad_length'
            WHEN NOT regexp_matches(fixlog_message, '(^|\|)10=[0-9]{3}\|$') THEN 'bad_trailer'
            WHEN regexp_extract(fixlog_message, '^[^|]*\|[^|]*\|35=([^|]*)\|', 1) NOT IN ('D', '8', 'j')
              THEN 'unknown_type' END AS rule,
       fixlog_message
FROM v WHERE rule IS NOT NULL"""

ARCHIVE_BY_LOG_DATE_SQL = _DECODED_RECORDS + f""",
once AS (SELECT DISTINCT ON (shard_id, sequence_number) *, CAST({log_time('fixlog_timestamp_raw')} AS DATE) AS log_date FROM decoded)
SELECT log_date, COUNT(*) AS records, COUNT(*) FILTER (WHERE MessageType = 'NewOrderSingle') AS new_orders,
       COUNT(DISTINCT fixlog_session) AS sessions, MIN(arrival_ts) AS first_arrival, MAX(arrival_ts) AS last_arrival
FROM once GROUP BY log_date"""

SHIPPING_AUDIT_SQL = _ENV + """,
kept AS (SELECT DISTINCT path, line_number, value FROM fix_log_lines),
parts AS (
  SELECT *, split_part(value, ' ', 1) AS t, CASE WHEN strpos(value, ' ') > 0 THEN split_part(value, ' ', 2) END AS s,
         CASE WHEN length(value) - length(replace(value, ' ', '')) >= 2
              THEN substr(value, length(split_part(value, ' ', 1)) + length(split_part(value, ' ', 2)) + 3) END AS m
  FROM kept
)
SELECT path, line_number, CASE WHEN m IN (SELECT fixlog_message FROM env WHERE fixlog_message IS NOT NULL) THEN 'altered' ELSE 'missing' END AS status, value
FROM parts WHERE NOT EXISTS (
  SELECT 1 FROM env e WHERE e.fixlog_timestamp IS NOT DISTINCT FROM t AND e.fixlog_session IS NOT DISTINCT FROM s
                        AND e.fixlog_message IS NOT DISTINCT FROM m)"""

ROUTE_FLOWS_SQL = r"""
SELECT f.destination, l.path, l.line_number,
       CASE WHEN f.conversion = 'CSVTOJSON' THEN
         to_json(json_object(f.field_names[1], split_part(l.value, ' ', 1),
                             f.field_names[2], CASE WHEN strpos(l.value, ' ') > 0 THEN split_part(l.value, ' ', 2) END,
                             f.field_names[3], CASE WHEN length(l.value) - length(replace(l.value, ' ', '')) >= 2
                               THEN substr(l.value, length(split_part(l.value, ' ', 1)) + length(split_part(l.value, ' ', 2)) + 3) END))::VARCHAR
       ELSE l.value END AS payload
FROM fix_log_lines l JOIN shipper_flows f
  ON regexp_full_match(l.path, replace(replace(f.file_pattern, '.', '\.'), '*', '.*'))"""

SESSION_SYMBOL_CONCENTRATION_SQL = _DECODED_RECORDS + """,
ps AS (SELECT fixlog_session, Symbol, COUNT(*) AS n,
              CAST(coalesce(SUM(Notional), 0) AS DECIMAL(28,2)) AS notional
       FROM decoded WHERE MessageType = 'NewOrderSingle' AND fixlog_session IS NOT NULL
         AND Symbol IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fixlog_session
                                        ORDER BY notional DESC, Symbol ASC) AS r FROM ps)
SELECT fixlog_session, SUM(n) AS orders, CAST(SUM(notional) AS DECIMAL(28,2)) AS gross_notional,
       COUNT(*) AS symbols, first(Symbol) FILTER (WHERE r = 1) AS top_symbol,
       first(notional) FILTER (WHERE r = 1) AS top_notional,
       CASE WHEN SUM(notional) > 0
            THEN CAST(first(notional) FILTER (WHERE r = 1) AS DOUBLE) / CAST(SUM(notional) AS DOUBLE)
            END AS top_share
FROM ranked GROUP BY fixlog_session"""
