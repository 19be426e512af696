"""Column builders that read FIX fields out of a pipe-delimited message.

A message is a run of `tag=value` fields, each ended by `|`. A field is
looked up as the leftmost `|<tag>=<value>|` whose value matches a pattern,
so the leading pipe keeps tag 155 from matching 55, and a value that fails
the pattern lets a later occurrence of the same tag win. Everything here
is a JVM-side expression (regexp_extract, split_part, ...), so it stays
inside whole-stage codegen and works unchanged on streams.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value patterns the decoder accepts for each tag it reads (a value that
# fails its pattern counts as absent):
#   35 message type: one character, digit or letter
#   55 symbol: capital letters and dots
#   58 text: letters and dots
#   38 quantity: digits only
#   44 price: digits, then dots, then digits (so "", "." and "1..2" also fit)
#   54 side: one character, digit or capital letter
MESSAGE_TYPE_PATTERN = "[0-9A-Za-z]"
SYMBOL_PATTERN = "[A-Z.]+"
TEXT_PATTERN = "[A-Za-z.]+"
QUANTITY_PATTERN = "[0-9]+"
PRICE_PATTERN = r"[0-9]*\.*[0-9]*"
SIDE_PATTERN = "[0-9A-Z]"

# Any field value (an empty one reads as absent).
ANY_VALUE = "[^|]*"
DIGITS = "[0-9]+"

# Message type codes and the names the decoder gives them.
NEW_ORDER = "D"
EXECUTION = "8"
BUSINESS_REJECT = "j"
MESSAGE_TYPE_NAMES = {"D": "NewOrderSingle", "8": "Execution", "j": "BusinessReject"}
OTHER = "Other"

_TAG_RE = re.compile(r"^[0-9]+$")


def _as_col(message: Column | str) -> Column:
    return F.col(message) if isinstance(message, str) else message


def tag_regex(tag: str, pattern: str) -> str:
    """Java regex matching `|tag=value|` with the value in group 1."""
    if not _TAG_RE.match(str(tag)):
        raise ValueError(f"a FIX tag is a string of digits, got {tag!r}")
    return r"\|" + str(tag) + "=((?:" + pattern + r"))\|"


def tag_value(message: Column | str, tag: str, pattern: str = ANY_VALUE) -> Column:
    """Value of the leftmost `|tag=v|` whose v matches `pattern`; NULL when
    there is none, when v is empty, or when the message is NULL."""
    extracted = F.regexp_extract(_as_col(message), tag_regex(tag, pattern), 1)
    return F.nullif(extracted, F.lit(""))


def field_text(message: Column | str, tag: str) -> Column:
    """Text between the leftmost `|tag=` and the next `|` (or the end).

    Unlike `tag_value` no pattern applies and an empty value stays `''`;
    NULL only when `|tag=` does not occur. Plain string search, no regex.
    """
    msg = _as_col(message)
    marker = f"|{tag}="
    after = F.split_part(msg, F.lit(marker), F.lit(2))
    return F.when(F.instr(msg, marker) > 0, F.substring_index(after, "|", 1))


def message_type(code: Column) -> Column:
    """Tag-35 code to the decoder's message type name."""
    out = F.when(code == NEW_ORDER, MESSAGE_TYPE_NAMES[NEW_ORDER])
    out = out.when(code == EXECUTION, MESSAGE_TYPE_NAMES[EXECUTION])
    out = out.when(code == BUSINESS_REJECT, MESSAGE_TYPE_NAMES[BUSINESS_REJECT])
    return out.otherwise(OTHER)


def side_name(code: Column) -> Column:
    """Tag-54 code to Buy / Sell / Other."""
    return F.when(code == "1", "Buy").when(code == "2", "Sell").otherwise(OTHER)


def side_sign(code: Column) -> Column:
    """Tag-54 code to +1 (buy), -1 (sell), else NULL."""
    return F.when(code == "1", F.lit(1)).when(code == "2", F.lit(-1)).cast("int")


def message_code(message: Column | str) -> Column:
    """Tag 35, one digit or letter."""
    return tag_value(message, "35", MESSAGE_TYPE_PATTERN)


def symbol(message: Column | str) -> Column:
    """Tag 55: capital letters and dots."""
    return tag_value(message, "55", SYMBOL_PATTERN)


def message_text(message: Column | str) -> Column:
    """Tag 58: letters and dots."""
    return tag_value(message, "58", TEXT_PATTERN)


def quantity(message: Column | str) -> Column:
    """Tag 38 as an int; NULL when absent or too large."""
    return tag_value(message, "38", QUANTITY_PATTERN).try_cast("int")


def price(message: Column | str) -> Column:
    """Tag 44 as decimal(18,2), rounded half up; NULL when it cannot be read."""
    return tag_value(message, "44", PRICE_PATTERN).try_cast("decimal(18,2)")


def notional(price_col: Column, quantity_col: Column) -> Column:
    """Price times quantity as decimal(18,2); NULL if either is NULL or the
    product does not fit."""
    return (price_col * quantity_col).try_cast("decimal(18,2)")


def side_code(message: Column | str) -> Column:
    """Tag 54, one digit or capital letter."""
    return tag_value(message, "54", SIDE_PATTERN)


def text_digest(text: Column | str) -> Column:
    """A 16-byte MD5 digest of a text, to count distinct long texts without
    shuffling the texts themselves (a collision among 10^12 distinct texts
    has a probability near 10^-15)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.md5(c))
