"""Trailing-window totals: frame edges, NULLs, ties, and agreement with a
brute-force frame and with Spark's own bounded range frame."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapewatch.operators.alerts import gross_notional_alerts
from tapewatch.operators.rolling import (
    GROSS_COUNT, GROSS_SUMS, rolling_gross, trailing_totals_plain,
)

SCHEMA = "Symbol string, Quantity int, Notional decimal(18,2), event_time timestamp_ntz, id int"
T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(s, q, None if n is None else Decimal(n), T0 + dt.timedelta(milliseconds=ms), i)
         for i, (s, q, n, ms) in enumerate(rows)], SCHEMA)


def _by_id(df):
    return {r.id: (r.TotalGrossQuantity, r.TotalGrossNotional, r.TotalGrossOrderCount)
            for r in df.collect()}


def test_frame_edges(spark):
    rows = [("A", 1, "1", 0), ("A", 1, "10", 60000), ("A", 1, "100", 60000),
            ("A", 1, "1000", 60001)]
    got = _by_id(rolling_gross(_orders(spark, rows)))
    assert [got[i][1] for i in range(4)] == [Decimal(1), Decimal(111), Decimal(111),
                                             Decimal(1110)]
    assert [got[i][2] for i in range(4)] == [1, 3, 3, 3]


def test_nulls_symbols_and_limit(spark):
    rows = [("A", 100, None, 0), ("A", 200, None, 10),
            (None, 1, "5", 0), (None, 1, "6", 5),
            ("B", None, "600000000.00", 0), ("B", 7, "400000000.00", 1),
            ("B", 1, "0.01", 2)]
    got = _by_id(rolling_gross(_orders(spark, rows)))
    assert got[1] == (300, None, 2)
    assert got[3] == (2, Decimal(11), 2)
    assert got[5] == (7, Decimal("1000000000.00"), 2)
    assert got[6] == (8, Decimal("1000000000.01"), 3)
    alerts = gross_notional_alerts(_orders(spark, rows)).collect()
    assert [(a.TotalGrossNotionalSymbol, a.TotalGrossNotional) for a in alerts] == [
        ("B", Decimal("1000000000.01"))]
    assert alerts[0].EventTimeStamp == "2024-01-01T09:00:00.002"


def _brute(rows, span_ms=60000):
    out = {}
    for i, (s, q, n, t) in enumerate(rows):
        frame = [r for r in rows if r[0] == s and t - span_ms <= r[3] <= t]
        qs = [r[1] for r in frame if r[1] is not None]
        ns = [Decimal(r[2]) for r in frame if r[2] is not None]
        out[i] = (sum(qs) if qs else None, sum(ns) if ns else None, len(frame))
    return out


row = st.tuples(st.sampled_from(["A", "B", None]),
                st.one_of(st.none(), st.integers(-5, 10000)),
                st.one_of(st.none(), st.decimals(-1000, 100000, places=2).map(str)),
                st.integers(0, 400000).map(lambda x: x - x % 250))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([60001, 90000, 600000]))
def test_matches_brute_force(spark, rows, bucket_ms):
    df = _orders(spark, rows)
    fast = _by_id(rolling_gross(df, bucket_us=bucket_ms * 1000))
    assert fast == _brute(rows)


def test_matches_bounded_range_frame(spark, sf001):
    from tapewatch.plans.queries import _decoded
    from tapewatch.operators.decode import new_orders

    orders = new_orders(_decoded(spark, sf001)).select(
        "Symbol", "Quantity", "Notional", "fixlog_message", "event_time")
    cols = ["Symbol", "event_time", "fixlog_message", *GROSS_SUMS, GROSS_COUNT]
    fast = rolling_gross(orders, bucket_us=120_000_000).select(cols)
    plain = trailing_totals_plain(orders, ["Symbol"], "event_time", GROSS_SUMS,
                                  GROSS_COUNT).select(cols)
    assert fast.exceptAll(plain).count() == 0
    assert plain.exceptAll(fast).count() == 0


def test_one_exchange_and_no_python(spark, sf001):
    from tapewatch.plans.queries import gross_notional_alerts as query

    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
