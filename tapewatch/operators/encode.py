"""Encoding typed orders as FIX log lines.

Each order becomes two lines: the client's new order, logged 1 ms after
its transaction time, and the broker's reply (a full fill or a business
reject), logged 7 ms after. Messages are built with `concat_ws` over
typed columns, so rendering stays in whole-stage codegen; the body length
(tag 9) is the character count from `35=` through the pipe before `10=`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import format_log_time

# Fixed header, trailer and field values the generator writes.
FIX_VERSION = "8=FIX4.4"
TRAILER = "10=000"
ORDER_TYPE_LIMIT = "2"
TIME_IN_FORCE_DAY = "0"
ORDER_TEXT = "NewOrderSingle"
FILL_TEXT = "ExecReportFilled"
REJECT_TEXT = "BusinessReject"

# Delays after the transaction time, in ms: the order is sent and logged
# after the engine delay; the broker's reply transacts after the execution
# delay and is sent and logged one engine delay later.
ORDER_SENT_MS = 1
REPLY_TRANSACT_MS = 6
REPLY_SENT_MS = 7


def session_tag(pid: Column, host: Column) -> Column:
    """`<pid>@<host>`, joined as stored."""
    return F.concat(pid, F.lit("@"), host)


def client_id(pid: Column, host: Column) -> Column:
    return F.concat(F.lit("CLIENT_"), pid, F.lit("_"), host)


def broker_id(pid: Column, host: Column) -> Column:
    return F.concat(F.lit("BROKER_"), pid, F.lit("_"), host)


def ten_digits(n: Column) -> Column:
    """Zero-padded to ten digits; longer or negative numbers are written in
    full (`lpad` alone would cut them)."""
    text = n.cast("long").cast("string")
    return F.when((F.length(text) < 10) & (n >= 0), F.lpad(text, 10, "0")).otherwise(
        F.format_string("%010d", n.cast("long")))


def _field(tag: str, value: Column | str) -> Column:
    v = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.concat(F.lit(f"{tag}="), v)


def _message(body_fields: list[Column]) -> Column:
    body = F.concat(F.concat_ws("|", *body_fields), F.lit("|"))
    return F.concat(F.lit(FIX_VERSION + "|9="), F.length(body).cast("string"), F.lit("|"),
                    body, F.lit(TRAILER + "|"))


def _after(t0: Column, ms: int) -> Column:
    return F.timestamp_add("MILLISECOND", F.lit(ms), t0)


def order_texts(o) -> dict[str, Column]:
    """Texts each order's messages share, computed once per order: ids,
    times, and the typed values as written."""
    pid, host, t0 = o["pid"], o["host"], o["t0"]
    return {
        "_client": client_id(pid, host), "_broker": broker_id(pid, host),
        "_q": ten_digits(o["seq"]), "_seq": o["seq"].cast("string"),
        "_t0": format_log_time(t0),
        "_sent": format_log_time(_after(t0, ORDER_SENT_MS)),
        "_reply_t": format_log_time(_after(t0, REPLY_TRANSACT_MS)),
        "_reply_sent": format_log_time(_after(t0, REPLY_SENT_MS)),
        "_qty": o["quantity"].cast("string"), "_px": o["price"].cast("string"),
        "_side": o["side"].cast("string"), "_sym": o["symbol"].cast("string"),
    }


def order_message() -> Column:
    """The new-order message, from the texts `order_texts` adds."""
    c = {k: F.col(k) for k in ("_client", "_broker", "_q", "_seq", "_t0", "_sent", "_qty",
                               "_px", "_side", "_sym")}
    return _message([
        _field("35", "D"), _field("34", c["_seq"]),
        _field("49", c["_client"]), _field("56", c["_broker"]),
        _field("52", c["_sent"]), _field("11", c["_q"]), _field("38", c["_qty"]),
        _field("40", ORDER_TYPE_LIMIT), _field("44", c["_px"]), _field("54", c["_side"]),
        _field("55", c["_sym"]), _field("59", TIME_IN_FORCE_DAY),
        _field("58", ORDER_TEXT), _field("60", c["_t0"])])


def fill_message() -> Column:
    """The broker's full fill, from the texts `order_texts` adds."""
    q, qty, px = F.col("_q"), F.col("_qty"), F.col("_px")
    return _message([
        _field("35", "8"), _field("34", F.col("_seq")),
        _field("49", F.col("_broker")), _field("56", F.col("_client")),
        _field("52", F.col("_reply_sent")),
        _field("37", q), _field("41", q), _field("17", q),
        _field("39", "2"), _field("150", "F"), _field("151", "0"),
        _field("14", qty), _field("32", qty), _field("6", px), _field("31", px),
        _field("38", qty), _field("40", ORDER_TYPE_LIMIT), _field("44", px),
        _field("54", F.col("_side")), _field("55", F.col("_sym")), _field("59", TIME_IN_FORCE_DAY),
        _field("58", FILL_TEXT), _field("60", F.col("_reply_t"))])


def reject_message() -> Column:
    """The broker's business reject, from the texts `order_texts` adds."""
    q = F.col("_q")
    return _message([
        _field("35", "j"), _field("34", F.col("_seq")),
        _field("49", F.col("_broker")), _field("56", F.col("_client")),
        _field("52", F.col("_reply_sent")),
        _field("37", q), _field("41", q),
        _field("38", F.col("_qty")), _field("40", ORDER_TYPE_LIMIT), _field("44", F.col("_px")),
        _field("54", F.col("_side")), _field("55", F.col("_sym")), _field("59", TIME_IN_FORCE_DAY),
        _field("45", F.col("_seq")), _field("372", "D"), _field("380", "0"),
        _field("58", REJECT_TEXT), _field("60", F.col("_reply_t"))])


def encode_orders(orders: DataFrame, reply_type: Column | None = None) -> DataFrame:
    """Two log lines per order: `session, log_time, line, seq, kind`.

    `reply_type` ('8' fill or 'j' reject) picks the reply; fills when
    omitted. `kind` is 0 for the order and 1 for the reply, so sorting by
    (log_time, seq, kind) gives log order.
    """
    o = {c: F.col(c) for c in ("pid", "host", "seq", "t0", "symbol", "quantity", "price", "side")}
    staged = orders.select(
        session_tag(o["pid"], o["host"]).alias("session"), o["seq"].alias("seq"),
        *(reply_type.alias("_reply") if reply_type is not None else F.lit("8").alias("_reply"),),
        *[c.alias(k) for k, c in order_texts(o).items()])
    reply = F.when(F.col("_reply") == "j", reject_message()).otherwise(fill_message())
    lines = staged.select(
        "session", "seq",
        F.inline(F.array(
            F.struct(F.col("_sent").alias("log_time"), F.lit(0).alias("kind"),
                     order_message().alias("message")),
            F.struct(F.col("_reply_sent").alias("log_time"), F.lit(1).alias("kind"),
                     reply.alias("message")))))
    return lines.select(
        "session", "log_time",
        F.concat_ws(" ", "log_time", "session", "message").alias("line"), "seq", "kind")


def format_log_lines(time_text: Column, session: Column, message: Column) -> Column:
    """`<time> <session> <message>`, the inverse of splitting a line."""
    return F.concat_ws(" ", time_text, session, message)
