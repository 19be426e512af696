"""Alert reports on made-up orders whose answers can be worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tapewatch.operators import frames


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-01T{text}")


@pytest.fixture(scope="module")
def orders(spark):
    # Symbol, notional in hundreds of millions, log time, arrival, session.
    rows = [("A", 6, "10:00:00", "10:00:01", "s1"), ("A", 5, "10:01:00", "10:01:01", "s2"),   # 11 at 10:01:00, ends included
            ("A", None, "10:01:00", "10:05:00", None),                                       # completes that frame late
            ("B", 1, "10:04:00", "10:04:00", "s1"),                                          # watermark of 10:03 for the rows below
            ("C", 11, "10:03:00", "10:04:00.5", "s1"),                                       # at the watermark: in time
            ("D", 11, "10:02:59.999", "10:04:00.5", "s1"),                                   # behind it: late
            (None, 6, "10:03:30", "10:04:01", "s1"), (None, 5, "10:02:40", "10:04:02", "s1"),  # in its frame, but late
            ("E", 10, "10:04:00", "10:03:59", "s1")]                                         # exactly the limit: no alert
    shaped = [(s, 1, None if n is None else Decimal(n) * 10**8, moment(t), moment(a), who) for s, n, t, a, who in rows]
    return spark.createDataFrame(shaped, "Symbol string, Quantity int, Notional decimal(18,2), event_time timestamp_ntz, arrival_ts timestamp_ntz, fixlog_session string")


def test_latency_counts_to_the_frames_last_arrival(orders):
    found = {(r.Symbol, r.EventTimeStamp[11:], r.latency_ms) for r in frames.alert_latency(orders).collect()}
    assert found == {("A", "10:01:00.000", 240_000), ("C", "10:03:00.000", 60_500), ("D", "10:02:59.999", 60_501), (None, "10:03:30.000", 32_000)}
    assert frames.alert_latency(orders).where("Symbol = 'A'").count() == 2


def test_late_alerts_keep_rows_at_the_watermark(orders):
    found = {(r.Symbol, r.order_late, r.on_time_notional, r.full_notional) for r in frames.late_alerts(orders).collect()}
    hundred = Decimal(10**8)
    assert found == {("A", True, 11 * hundred, 11 * hundred), ("D", True, None, 11 * hundred), (None, False, 6 * hundred, 11 * hundred)}
    assert frames.late_alerts(orders.where("false")).count() == 0


def test_contributors_add_up_to_the_frame(orders):
    found = {(r.fixlog_session, r.orders, r.notional, r.share) for r in frames.alert_contributors(orders.where("Symbol = 'A'")).collect()}
    assert found == {("s1", 1, Decimal(6 * 10**8), 6 / 11), ("s2", 1, Decimal(5 * 10**8), 5 / 11), (None, 1, None, None)}
