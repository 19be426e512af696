"""Shipped stream records: reading them and binding their JSON envelope.

A record's `data` is one JSON object per log line. Two envelope layouts
exist: `fixlog_timestamp / fixlog_session / fixlog_message`, and an older
`timestamp / session / rawFix`. The first wins when any of its keys is
present. Binding is pure JSON-to-struct work on the executors; no row ever
leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewatch.functions.times import parse_log_time

FIXLOG_NAMES = ("fixlog_timestamp", "fixlog_session", "fixlog_message")
LEGACY_NAMES = ("timestamp", "session", "rawFix")

RECORD_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("data", T.StringType()),
])

# Reasons a record is set aside, in the order they are checked.
QUARANTINE_REASONS = ("not_json", "no_envelope", "null_message", "null_session", "bad_time")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet records table with the declared schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def bind_envelopes(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Add `is_object`, `name_set` and the three envelope columns.

    `is_object` is true when `data` is one JSON object and nothing else (empty
    and truncated text, or more behind the object, are not). `name_set` is 'fixlog', 'legacy' or 'none'
    (NULL for non-objects); missing keys and JSON nulls give NULL values.
    """
    data = F.col(data_col)
    # In brackets, text behind the object breaks the list or makes it longer.
    parsed = F.from_json(F.concat(F.lit("["), data, F.lit("]")), "array<map<string,string>>")
    # Parse once, as a one-element generator: filters on the parsed value
    # then stay above it and reuse it, instead of being pushed down into
    # the scan and parsing the JSON a second time there.
    out = records.select("*", F.inline(F.array(F.struct(parsed.alias("_list")))))
    out = out.withColumn("_env", F.when(F.size("_list") == 1, F.get("_list", F.lit(0))))
    is_object = F.col("_env").isNotNull()
    has_fixlog, has_legacy = (reduce(or_, (F.map_contains_key("_env", n) for n in names))
                              for names in (FIXLOG_NAMES, LEGACY_NAMES))
    name_set = (F.when(~F.col("is_object"), F.lit(None).cast("string"))
                .when(has_fixlog, "fixlog").when(has_legacy, "legacy").otherwise("none"))
    out = out.withColumn("is_object", F.coalesce(is_object, F.lit(False)))
    out = out.withColumn("name_set", name_set)
    for new, legacy in zip(FIXLOG_NAMES, LEGACY_NAMES):
        out = out.withColumn(
            new,
            F.when(F.col("name_set") == "fixlog", F.try_element_at("_env", F.lit(new)))
            .when(F.col("name_set") == "legacy", F.try_element_at("_env", F.lit(legacy))))
    return out.drop("_env", "_list")


def quarantine_reason() -> Column:
    """First failed check of a bound record, or NULL when it passes all.

    Needs the columns `bind_envelopes` adds.
    """
    return (F.when(~F.col("is_object"), "not_json")
            .when(F.col("name_set") == "none", "no_envelope")
            .when(F.col("fixlog_message").isNull(), "null_message")
            .when(F.col("fixlog_session").isNull(), "null_session")
            .when(parse_log_time("fixlog_timestamp").isNull(), "bad_time"))


def scan_envelopes(records: DataFrame) -> DataFrame:
    """Bound envelope per JSON-object record, with the name set it used."""
    bound = bind_envelopes(records).where("is_object")
    return bound.select("shard_id", "sequence_number", "arrival_ts", "name_set",
                        *FIXLOG_NAMES)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that fail a check, with the first failing reason."""
    bound = bind_envelopes(records).withColumn("reason", quarantine_reason())
    return bound.where(F.col("reason").isNotNull()).select(
        "shard_id", "sequence_number", "arrival_ts", "reason", "data")
