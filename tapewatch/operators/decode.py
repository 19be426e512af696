"""Decoding FIX messages into the typed decoded table.

Each tag is extracted once (six regexes per message), then the typed
columns are derived in a second projection. Casts are `try_cast`, so a
value the pattern admits but the type cannot hold (`1..2`, an int that
overflows) becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewatch.functions import tags
from tapewatch.functions.times import parse_log_time
from tapewatch.sources.records import bind_envelopes

# Output layout of the decoded table: name, type, and the character limit
# for text columns.
DECODED_LAYOUT = (
    ("MessageType", "string", 32),
    ("Symbol", "string", 32),
    ("Text", "string", 32),
    ("Quantity", "int", None),
    ("Price", "decimal(18,2)", None),
    ("Notional", "decimal(18,2)", None),
    ("Side", "string", 32),
    ("SideSign", "int", None),
    ("fixlog_session", "string", 512),
    ("fixlog_message", "string", 512),
    ("fixlog_timestamp", "string", 32),
)
DECODED_COLUMNS = tuple(name for name, _, _ in DECODED_LAYOUT)

# Output layout of the alert table.
ALERT_LAYOUT = (
    ("TotalGrossNotionalSymbol", "string", 32),
    ("TotalGrossQuantity", "int", None),
    ("TotalGrossNotional", "decimal(18,2)", None),
    ("TotalGrossOrderCount", "int", None),
    ("EventTimeStamp", "string", 32),
)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "decimal(18,2)": T.DecimalType(18, 2)}
DECODED_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t, _ in DECODED_LAYOUT])
ALERT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t, _ in ALERT_LAYOUT])


def conform_output(df: DataFrame, layout=DECODED_LAYOUT) -> DataFrame:
    """Fit a result into a declared output layout by position.

    Names come from the layout; values are `try_cast` to its types (NULL
    on overflow) and text is cut to its character limits.
    """
    if len(df.columns) != len(layout):
        raise ValueError(f"{len(df.columns)} columns for a layout of {len(layout)}")
    cols = []
    for src, (name, dtype, width) in zip(df.columns, layout):
        c = F.col(f"`{src}`").try_cast(dtype)
        if width is not None:
            c = F.substring(c, 1, width)
        cols.append(c.alias(name))
    return df.select(*cols)


def decode_columns(df: DataFrame, message_col: str = "fixlog_message") -> DataFrame:
    """Add the decoded columns computed from a message column.

    Keeps every input column (the envelope passes through unchanged) and
    drops no rows.
    """
    m = F.col(message_col)
    extracted = df.withColumns({
        "_t35": tags.message_code(m),
        "Symbol": tags.symbol(m),
        "Text": tags.message_text(m),
        "Quantity": tags.quantity(m),
        "Price": tags.price(m),
        "_t54": tags.side_code(m),
    })
    typed = extracted.withColumns({
        "MessageType": tags.message_type(F.col("_t35")),
        "Side": tags.side_name(F.col("_t54")),
        "SideSign": tags.side_sign(F.col("_t54")),
        "Notional": tags.notional(F.col("Price"), F.col("Quantity")),
    })
    return typed.drop("_t35", "_t54")


def decode_messages(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope rows to the eleven decoded columns, cut to the output widths.

    `keep` names extra input columns (record keys, paths) to carry in front.
    """
    decoded = decode_columns(envelopes)
    cut = []
    for name, _, width in DECODED_LAYOUT:
        c = F.col(name)
        if width is not None:
            c = F.substring(c, 1, width)
        cut.append(c.alias(name))
    return decoded.select(*keep, *cut)


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shipped records to decoded rows: one row per record whose data is a
    JSON object, repeats kept."""
    bound = bind_envelopes(records).where("is_object")
    return decode_messages(bound, keep)


def new_orders(decoded: DataFrame) -> DataFrame:
    """Decoded new orders (tag 35 exactly 'D') with their parsed event time.

    Rows whose time does not parse stay, with a NULL `event_time`.
    """
    orders = decoded.where(F.col("MessageType") == tags.MESSAGE_TYPE_NAMES[tags.NEW_ORDER])
    return orders.withColumn("event_time", parse_log_time("fixlog_timestamp"))
