"""Checks and alerts on the typed order blotter (one row per order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import format_log_time
from tapewatch.operators.alerts import ALERT_LIMIT
from tapewatch.operators.rolling import DEFAULT_BUCKET_US, MINUTE_US, trailing_totals

# Rules an order can break, in report order.
BLOTTER_RULES = ("no_symbol", "unknown_symbol", "no_price", "bad_price", "bad_quantity",
                 "no_side", "bad_side", "repeated_seq")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Blotter rows with repeated copies (same order_id) kept once."""
    return orders.dropDuplicates(["order_id"])


def blotter_rule_breaks(orders: DataFrame, symbols: DataFrame) -> DataFrame:
    """`order_id, session_id, rule` for every rule each distinct order breaks.

    Missing values break only their `no_*` rule. The symbol list joins as
    a small distinct table; repeated sequence numbers are counted per
    (session_id, seq), a fine-grained partition.
    """
    listed = symbols.select(F.col("ticker").alias("_listed")).distinct()
    o = distinct_orders(orders).join(listed, F.col("symbol") == F.col("_listed"), "left")
    same_seq = F.count("*").over(Window.partitionBy("session_id", "seq"))
    o = o.withColumn("_same_seq", same_seq)
    checks = {
        "no_symbol": F.col("symbol").isNull(),
        "unknown_symbol": F.col("symbol").isNotNull() & F.col("_listed").isNull(),
        "no_price": F.col("price").isNull(),
        "bad_price": F.col("price") <= 0,
        "bad_quantity": F.col("quantity") <= 0,
        "no_side": F.col("side").isNull(),
        "bad_side": ~F.col("side").isin(1, 2),
        "repeated_seq": F.col("_same_seq") > 1,
    }
    broken = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks.items()]),
                      lambda r: r.isNotNull())
    return o.select("order_id", "session_id", F.explode(broken).alias("rule"))


def blotter_gross_alerts(orders: DataFrame, limit=ALERT_LIMIT, span_us: int = MINUTE_US,
                         bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Trailing-minute gross-notional alerts straight from the blotter.

    Frames group the symbol text exactly (case and spaces matter), on the
    microsecond transaction time; sums are not narrowed.
    """
    o = distinct_orders(orders).withColumn("notional", F.col("price") * F.col("quantity"))
    rolled = trailing_totals(
        o.select("order_id", "symbol", "quantity", "notional", "t0"), ["symbol"], "t0",
        {"TotalGrossQuantity": "quantity", "TotalGrossNotional": "notional"},
        "TotalGrossOrderCount", span_us=span_us, bucket_us=bucket_us)
    over = rolled.where(F.col("TotalGrossNotional") > F.lit(limit).cast("decimal(38,2)"))
    return over.select(
        "order_id", F.col("symbol").alias("TotalGrossNotionalSymbol"),
        "TotalGrossQuantity", F.col("TotalGrossNotional").cast("decimal(38,2)"),
        "TotalGrossOrderCount", format_log_time("t0").alias("EventTimeStamp"))
