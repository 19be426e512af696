"""Profiles of the message stream: types, tags, fields, framing, rates.

All take bound envelopes (`fixlog_timestamp, fixlog_session,
fixlog_message`, plus record keys where needed). Per-message work uses
higher-order array functions, so a message is split once and never
exploded just to be grouped back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.tags import tag_value, text_digest
from tapewatch.functions.times import parse_log_time, to_minute


def _messages(bound: DataFrame) -> DataFrame:
    return bound.where(F.col("fixlog_message").isNotNull())


def message_type_counts(bound: DataFrame) -> DataFrame:
    """Per (session, tag-35 text): records and distinct message texts
    (compared by digest, so the distinct count shuffles 16 bytes a row)."""
    typed = _messages(bound).withColumn("msg_type", tag_value("fixlog_message", "35", "[^|]+"))
    return typed.groupBy("fixlog_session", "msg_type").agg(
        F.count("*").alias("records"),
        F.count_distinct(text_digest("fixlog_message")).alias("messages"))


def tag_frequency(bound: DataFrame) -> DataFrame:
    """Per tag text: occurrences, records carrying it, records repeating it.

    Each message is split once into its tag list. Three indicator rows per
    tag come out of it: one per occurrence, one per distinct tag, and one
    per tag that repeats (found by comparing neighbours of the sorted
    list, linear in the field count). They are summed per tag with
    map-side partial aggregation, so only one row per tag per task is
    shuffled.
    """
    fields = F.filter(F.split("fixlog_message", r"\|", -1),
                      lambda f: (f != "") & (F.instr(f, "=") > 0))
    tags = F.transform(fields, lambda f: F.substring_index(f, "=", 1))
    rows = _messages(bound).select(tags.alias("_tags")).select(
        "_tags", F.array_sort("_tags").alias("_sorted"))
    n = F.size("_sorted")
    repeated = F.array_distinct(F.filter(
        F.zip_with(F.slice("_sorted", 1, F.greatest(n - 1, F.lit(1))),
                   F.slice("_sorted", 2, F.greatest(n - 1, F.lit(1))),
                   lambda a, b: F.when(a == b, a)),
        lambda t: t.isNotNull()))

    def marks(arr, occ: int, rec: int, rep: int):
        return F.transform(arr, lambda t: F.struct(t.alias("tag"), F.lit(occ).alias("o"),
                                                   F.lit(rec).alias("r"), F.lit(rep).alias("p")))

    indicators = F.concat(marks(F.col("_tags"), 1, 0, 0),
                          marks(F.array_distinct("_tags"), 0, 1, 0),
                          marks(repeated, 0, 0, 1))
    counted = rows.select(F.inline(indicators))
    return counted.groupBy("tag").agg(
        F.sum("o").cast("long").alias("occurrences"),
        F.sum("r").cast("long").alias("records"),
        F.sum("p").cast("long").alias("repeated"))


def message_fields(bound: DataFrame) -> DataFrame:
    """One row per field of every message: position, tag and value.

    The message is split on '|' and only a final empty piece is dropped; a
    piece without '=' has a NULL tag and the whole piece as value.
    """
    pieces = F.split("fixlog_message", r"\|", -1)
    trimmed = F.when(F.element_at(pieces, -1) == "",
                     F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    exploded = _messages(bound).select(
        "shard_id", "sequence_number", F.posexplode(trimmed).alias("_pos", "_piece"))
    has_eq = F.instr("_piece", "=") > 0
    return exploded.select(
        "shard_id", "sequence_number",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.when(has_eq, F.substring_index("_piece", "=", 1)).alias("tag"),
        F.when(has_eq, F.expr("substr(_piece, instr(_piece, '=') + 1)"))
        .otherwise(F.col("_piece")).alias("value"))


# Framing rules, in the order they are checked.
FRAMING_RULES = ("no_final_pipe", "bad_field", "bad_version", "no_length", "no_type",
                 "bad_length", "bad_trailer", "unknown_type")


def framing_failure(message: str = "fixlog_message") -> F.Column:
    """First framing rule a message breaks, or NULL when it is well framed.

    Body length is the character count from the start of the third field
    through the pipe before the last field.
    """
    m = F.col(message)
    fields = F.split(F.expr(f"substr({message}, 1, length({message}) - 1)"), r"\|", -1)
    n = F.size(fields)
    body_len = (F.length(m) - F.length(F.element_at(fields, 1))
                - F.length(F.try_element_at(fields, F.lit(2)))
                - 2 - F.length(F.element_at(fields, -1)) - 1)
    declared = F.regexp_extract(m, r"^8=FIX4\.4\|9=([0-9]+)\|", 1).try_cast("decimal(38,0)")
    msg_type = F.regexp_extract(m, r"^[^|]*\|[^|]*\|35=([^|]*)\|", 1)
    return (F.when(~m.endswith("|"), "no_final_pipe")
            .when(~m.rlike(r"^(?:[0-9]+=[^|]+\|)++$"), "bad_field")
            .when(~m.startswith("8=FIX4.4|"), "bad_version")
            .when(~m.rlike(r"^[^|]*\|9=[0-9]+\|"), "no_length")
            .when(~m.rlike(r"^[^|]*\|[^|]*\|35="), "no_type")
            .when((n < 3) | declared.isNull() | (declared != body_len), "bad_length")
            .when(~m.rlike(r"(^|\|)10=[0-9]{3}\|$"), "bad_trailer")
            .when(~msg_type.isin("D", "8", "j"), "unknown_type"))


def validate_messages(bound: DataFrame) -> DataFrame:
    """Records whose message breaks a framing rule, with the first one."""
    checked = _messages(bound).withColumn("rule", framing_failure())
    return checked.where(F.col("rule").isNotNull()).select(
        "shard_id", "sequence_number", "fixlog_session", "rule", "fixlog_message")


def session_minute_throughput(bound: DataFrame) -> DataFrame:
    """Per session and minute of log time: messages, new orders, characters."""
    timed = (_messages(bound).where(F.col("fixlog_session").isNotNull())
             .withColumn("_t", parse_log_time("fixlog_timestamp"))
             .where(F.col("_t").isNotNull()))
    is_order = tag_value("fixlog_message", "35", "[^|]+") == "D"
    return timed.groupBy("fixlog_session", to_minute("_t").alias("minute_start")).agg(
        F.count("*").alias("messages"),
        F.count(F.when(is_order, 1)).alias("orders"),
        F.sum(F.length("fixlog_message")).cast("long").alias("chars"))
