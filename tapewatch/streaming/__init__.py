"""Structured Streaming versions of the pumps: decode, rolling totals,
alerts, log shipping, statistics and de-duplication."""
