"""tapewatch: trade-log monitoring on Spark.

Decodes FIX order logs (raw log lines or shipped JSON records) into typed
rows, tracks each symbol's gross quantity, notional and order count over a
trailing time window, raises alerts above a notional limit, profiles and
validates the message stream, and encodes or generates FIX logs at scale.
Everything is expressed as DataFrame plans so Catalyst and the shuffle
machinery do the distribution; the same stateless column builders serve
batch and Structured Streaming.
"""

__version__ = "0.1.0"
