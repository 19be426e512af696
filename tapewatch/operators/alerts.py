"""Gross-notional alerts and the reports built on the rolling totals.

An alert is one row per new order whose symbol's trailing-minute gross
notional is strictly above the limit. Nothing suppresses repeats: every
order while the total stays high alerts again. Sides never net.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import epoch_micros, format_log_time
from tapewatch.operators.decode import ALERT_LAYOUT, conform_output
from tapewatch.operators.ordering import previous_in_order, running_max_in_order
from tapewatch.operators.rolling import DEFAULT_BUCKET_US, MINUTE_US, rolling_gross

# The alert fires above one billion of gross notional per symbol per minute.
ALERT_LIMIT = Decimal("1000000000.00")
# Limits compared by the sweep report.
SWEEP_LIMITS = (Decimal("500000000"), Decimal("1000000000"), Decimal("2000000000"),
                Decimal("5000000000"))


def _limit(limit) -> F.Column:
    return F.lit(Decimal(str(limit))).cast("decimal(38,2)")


def over_threshold(rolled: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Rolling rows whose notional is strictly above the limit (a total of
    exactly the limit, or NULL, does not alert)."""
    return rolled.where(F.col("TotalGrossNotional") > _limit(limit))


def stamp_alerts(rolled: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Alert rows in the alert table's layout, stamped with the order's own
    time as millisecond text, narrowed with NULL on overflow."""
    return conform_output(rolled.select(
        "Symbol", "TotalGrossQuantity", "TotalGrossNotional", "TotalGrossOrderCount",
        format_log_time(time_col).alias("EventTimeStamp")), ALERT_LAYOUT)


def alerts_from_rolling(rolled: DataFrame, time_col: str = "event_time",
                        limit=ALERT_LIMIT) -> DataFrame:
    """Alert rows from rolling totals: threshold, then stamp."""
    return stamp_alerts(over_threshold(rolled, limit), time_col)


def gross_notional_alerts(orders: DataFrame, time_col: str = "event_time",
                          limit=ALERT_LIMIT, span_us: int = MINUTE_US,
                          bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """From new orders with a time column: the alert table's rows."""
    rolled = rolling_gross(orders.select("Symbol", "Quantity", "Notional", time_col),
                           time_col=time_col, span_us=span_us, bucket_us=bucket_us)
    return alerts_from_rolling(rolled, time_col, limit)


def alert_counts_by_symbol(rolled: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Per symbol with alerts: how many, first and last alert time, peak."""
    over = rolled.where(F.col("TotalGrossNotional") > _limit(limit))
    return over.groupBy("Symbol").agg(
        F.count("*").alias("alerts"),
        F.min("event_time").alias("first_alert"),
        F.max("event_time").alias("last_alert"),
        F.max("TotalGrossNotional").alias("max_notional"))


def alerts_by_session(rolled: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Per sending session: orders, alerting orders, their share, and how
    many symbols its alerting orders touched."""
    alerting = F.col("TotalGrossNotional") > _limit(limit)
    return rolled.groupBy("fixlog_session").agg(
        F.count("*").alias("orders"),
        F.count(F.when(alerting, 1)).alias("alerting_orders"),
        F.count_distinct(F.when(alerting, F.col("Symbol"))).alias("symbols"),
    ).withColumn("share", F.col("alerting_orders") / F.col("orders")).select(
        "fixlog_session", "orders", "alerting_orders", "share", "symbols")


def peak_rolling_notional(rolled: DataFrame) -> DataFrame:
    """Per symbol: peak trailing notional, when it was first reached, the
    peak order count (independently) and the number of orders.

    `max_by` over (notional, -time) picks the earliest time of the peak in
    one aggregation pass, with map-side partial aggregation.
    """
    t_us = epoch_micros("event_time")
    peak = F.max_by(F.struct(F.col("TotalGrossNotional"), -t_us, F.col("event_time")),
                    F.struct(F.col("TotalGrossNotional"), -t_us))
    out = rolled.groupBy("Symbol").agg(
        F.max("TotalGrossNotional").alias("peak_notional"),
        peak.alias("_peak"),
        F.max("TotalGrossOrderCount").alias("peak_order_count"),
        F.count("*").alias("orders"))
    return out.select(
        "Symbol", "peak_notional",
        F.when(F.col("peak_notional").isNotNull(), F.col("_peak.event_time")).alias("peak_time"),
        "peak_order_count", "orders")


def alert_limit_sweep(rolled: DataFrame, limits=SWEEP_LIMITS) -> DataFrame:
    """Alerts each symbol would raise at each limit, in one pass over the
    rolling rows (one conditional count per limit), then unpivoted."""
    aggs = [F.count(F.when(F.col("TotalGrossNotional") > _limit(lim), 1)).alias(f"_a{i}")
            for i, lim in enumerate(limits)]
    per_symbol = rolled.groupBy("Symbol").agg(F.count("*").alias("orders"), *aggs)
    rows = F.array(*[F.struct(F.lit(Decimal(str(lim))).cast("decimal(18,2)").alias("limit"),
                              F.col(f"_a{i}").alias("alerts"))
                     for i, lim in enumerate(limits)])
    out = per_symbol.select("Symbol", "orders", F.inline(rows))
    return out.where(F.col("alerts") > 0).select(
        "limit", "Symbol", "alerts", "orders",
        (F.col("alerts") / F.col("orders")).alias("share"))


def alert_episodes(rolled: DataFrame, limit=ALERT_LIMIT,
                   bucket_us: int = 3_600_000_000) -> DataFrame:
    """Maximal runs of a symbol's consecutive time steps above the limit.

    Rows with equal time share their totals and form one step. A step
    starts an episode when it is above the limit and the step before it
    (by time) is not. Each above step belongs to the latest start at or
    before it. Both the previous step and the running latest start are
    computed per (symbol, hour) with carries from earlier hours, so a hot
    symbol is spread over many tasks.
    """
    above = F.col("TotalGrossNotional") > _limit(limit)
    steps = rolled.groupBy("Symbol", "event_time").agg(
        F.count("*").alias("rows"),
        F.max("TotalGrossNotional").alias("notional"),
        F.max("TotalGrossOrderCount").alias("order_count"),
        F.max(F.coalesce(above, F.lit(False))).alias("above"))
    t_us = epoch_micros("event_time")
    hour = F.floor(t_us / F.lit(bucket_us))
    steps = previous_in_order(steps, ["Symbol"], "event_time", ["above"], hour)
    steps = steps.withColumn(
        "_start_time",
        F.when(F.col("above") & ~F.coalesce(F.col("prev_above"), F.lit(False)),
               F.col("event_time")))
    steps = running_max_in_order(steps, ["Symbol"], "event_time", "_start_time",
                                 "episode_start", hour)
    return steps.where("above").groupBy("Symbol", "episode_start").agg(
        F.max("event_time").alias("episode_end"),
        F.sum("rows").alias("alerts"),
        F.max("notional").alias("peak_notional"),
        F.max("order_count").alias("peak_order_count"),
    )
