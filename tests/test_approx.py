"""Approximate reports stay within their stated bounds of the exact answer."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tapewatch.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    samples = defaultdict(list)
    for r in q.rolling_gross(spark, tables).where("TotalGrossNotional IS NOT NULL").collect():
        samples[r.Symbol].append(r.TotalGrossNotional)
    out = {r.Symbol: r for r in q.approx_rolling_notional_quantiles(spark, tables).collect()}
    assert set(out) == set(samples)
    for symbol, values in samples.items():
        values.sort()
        n = len(values)
        row = out[symbol]
        assert row.rows == n
        for qv, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = min(max(math.ceil((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert got in values[lo - 1:hi], (symbol, qv)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sessions_estimate(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = defaultdict(set)
    orders = Counter()
    for r in q.decode_records(spark, tables).where(
            "MessageType = 'NewOrderSingle' AND Symbol IS NOT NULL "
            "AND fixlog_session IS NOT NULL").collect():
        exact[r.Symbol].add(r.fixlog_session)
        orders[r.Symbol] += 1
    for r in q.approx_distinct_sessions_by_symbol(spark, tables).collect():
        n = len(exact[r.Symbol])
        assert r.orders == orders[r.Symbol]
        if n <= 10:
            assert r.sessions_estimate == n
        else:
            assert abs(r.sessions_estimate - n) <= 0.15 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = Counter(r.Symbol for r in q.decode_records(spark, tables).where(
        "MessageType = 'NewOrderSingle'").collect())
    total = sum(counts.values())
    got = {r.Symbol: r.orders_estimate for r in q.approx_top_symbols(spark, tables).collect()}
    for symbol, c in counts.items():
        if c >= 0.01 * total:
            assert symbol in got
        if c < 0.9 * 0.01 * total:
            assert symbol not in got
    for symbol, est in got.items():
        assert abs(est - counts[symbol]) <= 0.001 * total
