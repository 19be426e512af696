"""Log-time parsing and formatting.

Log times are zoneless local text cut to milliseconds,
`yyyy-MM-ddTHH:mm:ss.SSS`. They are parsed to TIMESTAMP_NTZ, so no session
zone or daylight-saving gap can shift a window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ for text exactly in the log format, else NULL.

    The regex gate enforces exactly three fraction digits (Spark's own
    parser accepts fewer); `try_cast` then rejects impossible dates and
    times such as Feb 30 or second 60.
    """
    c = _as_col(text)
    return F.when(c.rlike(LOG_TIME_REGEX), c.try_cast("timestamp_ntz"))


def format_log_time(ts: Column | str) -> Column:
    """Timestamp as log-format text, truncated to milliseconds."""
    text = _as_col(ts).cast("timestamp_ntz").cast("string")
    # Seconds come without a fraction or with one cut of its last zeros.
    return F.concat(F.substr(text, F.lit(1), F.lit(10)), F.lit("T"), F.substr(text, F.lit(12), F.lit(8)),
                    F.lit("."), F.rpad(F.substr(text, F.lit(21), F.lit(3)), 3, "0"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, without any zone."""
    c = _as_col(ts).cast("timestamp_ntz")
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def from_epoch_micros(us: Column | str) -> Column:
    """Inverse of `epoch_micros`: TIMESTAMP_NTZ from microseconds."""
    return F.timestamp_add("MICROSECOND", _as_col(us), F.expr(EPOCH_NTZ))


def truncate_micros(ts: Column | str, unit_us: int) -> Column:
    """TIMESTAMP_NTZ truncated down to a multiple of `unit_us` microseconds
    since the epoch (a minute is 60_000_000), without any zone."""
    us = epoch_micros(ts)
    return from_epoch_micros(F.floor(us / F.lit(unit_us)) * F.lit(unit_us))


def to_minute(ts: Column | str) -> Column:
    """The calendar minute a zoneless timestamp falls in."""
    return truncate_micros(ts, 60_000_000)
