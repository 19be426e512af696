"""Per-symbol market reports over decoded messages.

Per-symbol aggregates use partial aggregation, so each task ships at most
one row per symbol to the shuffle however hot a symbol is. Approximate
reports use mergeable sketches (HLL, quantile summaries) with bounded
state per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.tags import tag_value
from tapewatch.functions.times import parse_log_time, to_minute

NEW_ORDER_SINGLE = "NewOrderSingle"
EXECUTION = "Execution"


def _orders(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("MessageType") == NEW_ORDER_SINGLE)


def top_symbols_by_notional(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the largest total new-order notional.

    Ranked by notional descending, then symbol in binary order. The top-k
    runs as a distributed take-ordered (each task keeps k rows).
    """
    per_symbol = _orders(decoded).where(F.col("Symbol").isNotNull()).groupBy("Symbol").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("Notional"), F.lit(0)).cast("decimal(28,2)").alias("gross_notional"))
    top = per_symbol.orderBy(F.desc("gross_notional"), F.asc("Symbol")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("gross_notional"), F.asc("Symbol"))).cast("int"))
    return ranked.select("rank", "Symbol", "orders", "gross_notional")


def unknown_symbols(decoded: DataFrame, symbols: DataFrame) -> DataFrame:
    """Symbols traded in new orders that match no listed ticker exactly.

    Orders are aggregated per symbol before the anti-join, so only one row
    per traded symbol meets the (small) symbol list.
    """
    per_symbol = _orders(decoded).where(F.col("Symbol").isNotNull()).groupBy("Symbol").agg(
        F.count("*").alias("orders"),
        F.count_distinct("fixlog_session").alias("sessions"),
        F.min("fixlog_timestamp").alias("first_seen"))
    listed = symbols.select(F.col("ticker").alias("Symbol")).distinct()
    return per_symbol.join(listed, "Symbol", "left_anti")


def approx_distinct_sessions_by_symbol(decoded: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per symbol: a sketch estimate of distinct sending sessions.

    DataSketches HLL keeps exact coupon lists while a sketch is small (so
    small counts come out exact) and 2^lg_k registers beyond, about 1.6%
    relative error at lg_k = 12.
    """
    orders = _orders(decoded).where(F.col("Symbol").isNotNull()
                                    & F.col("fixlog_session").isNotNull())
    return orders.groupBy("Symbol").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fixlog_session", lg_k)).cast("double")
        .alias("sessions_estimate"),
        F.count("*").alias("orders"))


def approx_rolling_notional_quantiles(rolled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: approximate median, 90th and 99th percentile of the
    trailing-minute notional its orders saw (rank error at most n/accuracy)."""
    sample = rolled.where(F.col("TotalGrossNotional").isNotNull())
    q = F.percentile_approx("TotalGrossNotional", [0.5, 0.9, 0.99], accuracy)
    out = sample.groupBy("Symbol").agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select("Symbol", "rows", *[F.col("_q")[i].cast("decimal(28,2)").alias(n)
                                          for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_symbols(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least `share` of all new orders.

    One aggregation pass: per-symbol counts are combined map-side, so the
    shuffle carries one row per symbol per task; the grand total is a sum
    over that per-symbol table. Counts are exact, hence within any
    approximation bound.
    """
    counts = _orders(decoded).groupBy("Symbol").agg(F.count("*").alias("orders_estimate"))
    total = F.sum("orders_estimate").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(
        F.col("orders_estimate") >= F.lit(Decimal(str(share))) * F.col("_n")).select("Symbol", "orders_estimate")


def notional_per_minute(orders: DataFrame) -> DataFrame:
    """Per symbol and calendar minute: orders, quantity, gross, buy and sell
    notional. `orders` are new orders with `event_time`."""
    timed = orders.where(F.col("event_time").isNotNull())
    return timed.groupBy("Symbol", to_minute("event_time").alias("minute_start")).agg(
        F.count("*").alias("orders"),
        F.sum("Quantity").cast("long").alias("quantity"),
        F.sum("Notional").alias("gross_notional"),
        F.sum(F.when(F.col("Side") == "Buy", F.col("Notional"))).alias("buy_notional"),
        F.sum(F.when(F.col("Side") == "Sell", F.col("Notional"))).alias("sell_notional"))


def net_filled_by_symbol_day(decoded: DataFrame) -> DataFrame:
    """Per symbol and trading date: fills, bought, sold and net quantity,
    gross and net notional, from execution reports."""
    fills = decoded.where(F.col("MessageType") == EXECUTION).withColumn(
        "_t", parse_log_time("fixlog_timestamp")).where(F.col("_t").isNotNull())
    sign = F.col("SideSign")
    qty = F.col("Quantity").cast("long")
    signed_notional = F.when(sign == 1, F.col("Notional")).when(sign == -1, -F.col("Notional"))
    return fills.groupBy("Symbol", F.to_date("_t").alias("trade_date")).agg(
        F.count("*").alias("fills"),
        F.sum(F.when(sign == 1, qty)).alias("bought_quantity"),
        F.sum(F.when(sign == -1, qty)).alias("sold_quantity"),
        F.sum(sign.cast("long") * qty).alias("net_quantity"),
        F.sum("Notional").alias("gross_notional"),
        F.sum(signed_notional).alias("net_notional"))


def records_to_orders(decoded: DataFrame, raw_message: str = "raw_message") -> DataFrame:
    """Typed order rows from new-order messages, one per distinct (session,
    message text). Fields are read from the full message text."""
    m = raw_message
    orders = (_orders(decoded).where(F.col("fixlog_session").isNotNull())
              .dropDuplicates(["fixlog_session", m]))
    s = F.col("fixlog_session")
    return orders.select(
        F.substring_index(s, "@", 1).alias("pid"),
        F.when(F.instr(s, "@") > 0, F.expr("substr(fixlog_session, instr(fixlog_session, '@') + 1)"))
        .alias("host"),
        tag_value(m, "34", "[0-9]+").try_cast("bigint").alias("seq"),
        parse_log_time(tag_value(m, "60")).alias("t0"),
        F.col("Symbol").alias("symbol"), F.col("Quantity").alias("quantity"),
        F.col("Price").alias("price"),
        tag_value(m, "54", "[0-9]").try_cast("int").alias("side"))


def session_symbol_concentration(decoded: DataFrame) -> DataFrame:
    """Per sending session: new orders, gross notional, symbols traded, and
    the symbol carrying the most of that notional with its share.

    A client whose flow sits in one symbol is what drives that symbol's
    trailing-minute alerts. Two aggregations, both combined map-side: per
    (session, symbol), then per session over that much smaller table; the
    top symbol is the minimum of (-notional, symbol), so ties go to the
    first symbol in binary order.
    """
    orders = _orders(decoded).where(F.col("fixlog_session").isNotNull()
                                    & F.col("Symbol").isNotNull())
    per_symbol = orders.groupBy("fixlog_session", "Symbol").agg(
        F.count("*").alias("_orders"),
        F.coalesce(F.sum("Notional"), F.lit(0)).cast("decimal(28,2)").alias("_notional"))
    top = F.min(F.struct((-F.col("_notional")).alias("neg"), F.col("Symbol").alias("symbol")))
    per_session = per_symbol.groupBy("fixlog_session").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_notional").cast("decimal(28,2)").alias("gross_notional"),
        F.count("*").alias("symbols"),
        top.alias("_top"))
    top_notional = (-F.col("_top.neg")).cast("decimal(28,2)")
    return per_session.select(
        "fixlog_session", "orders", "gross_notional", "symbols",
        F.col("_top.symbol").alias("top_symbol"), top_notional.alias("top_notional"),
        F.when(F.col("gross_notional") > 0,
               top_notional.cast("double") / F.col("gross_notional").cast("double"))
        .alias("top_share"))
