"""Log-shipper flows: which lines go where, and in what form.

A flow names a path glob, a destination, and optionally the `CSVTOJSON`
conversion that splits a line on a delimiter into named fields and sends
it as one JSON object. `route` serves a whole table of flows, however large:
it finds the flows of each file first, by the part of their patterns before
the first `*`, and then joins them to the file's lines. For a few flows known
to the caller, `route_lines` is a single projection without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.globs import glob_to_regex
from tapewatch.sources.logs import split_fields

CSV_TO_JSON = "CSVTOJSON"


@dataclass(frozen=True)
class Flow:
    flow_id: int
    file_pattern: str
    destination: str
    conversion: str | None
    field_names: tuple[str, ...] | None
    delimiter: str | None


def flow_by_id(flows: DataFrame, flow_id: int) -> Flow:
    """One flow of the settings table."""
    for r in flows.where(F.col("flow_id") == flow_id).limit(1).collect():
        return Flow(r["flow_id"], r["file_pattern"], r["destination"], r["conversion"],
                    tuple(r["field_names"]) if r["field_names"] is not None else None,
                    r["delimiter"])
    raise KeyError(f"no flow {flow_id}")


def matching_flows(paths: DataFrame, flows: DataFrame) -> DataFrame:
    """Each distinct `path` with every row of `flows` whose pattern matches it."""
    beginnings = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    files = paths.select("path").distinct().select("path", F.explode(beginnings).alias("_literal"))
    # The pattern for LIKE: its own special characters are escaped, `*` becomes `%`.
    pattern = F.regexp_replace("file_pattern", r"([\\%_])", r"\\$1")
    known = flows.withColumns({"_literal": F.substring_index("file_pattern", "*", 1), "_like": F.replace(pattern, F.lit("*"), F.lit("%"))})
    return files.join(known, "_literal").where(F.like("path", F.col("_like"))).drop("_literal", "_like")


def json_string(text: Column) -> Column:
    """Text as a quoted JSON string, NULL as null."""
    quoted = F.to_json(F.array(text))
    return F.coalesce(F.when(text.isNotNull(), F.substring(quoted, F.lit(2), F.length(quoted) - 2)), F.lit("null"))


def converted(line: str, names: str, delimiter: str) -> Column:
    """As `envelope_json`, with names and delimiter from columns."""
    literal = F.concat(F.lit("\\Q"), F.coalesce(delimiter, F.lit(" ")), F.lit("\\E"))
    parts = F.split(F.col(line), literal, F.size(names))
    fields = F.transform(names, lambda name, at: F.concat(json_string(name), F.lit(":"), json_string(F.get(parts, at))))
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))


def route(lines: DataFrame, flows: DataFrame, n_shards: int = 8) -> DataFrame:
    """One row per (line, matching flow): `flow_id, destination, path,
    line_number, payload, shard`. Lines matching no flow produce nothing.

    `shard` is NULL without a partition-key option, a hash of the payload with
    DETERMINISTIC, and else a hash of the line's place.
    """
    settings = flows.select("flow_id", "file_pattern", "destination", "conversion", "partition_key_option",
                            F.coalesce("field_names", F.array().cast("array<string>")).alias("field_names"), "delimiter")
    sent = lines.select("path", "line_number", "value").join(matching_flows(lines, settings), "path")
    sent = sent.withColumn("payload", F.when(F.col("conversion").eqNullSafe(CSV_TO_JSON), converted("value", "field_names", "delimiter")).otherwise(F.col("value")))
    shard = F.when(F.col("partition_key_option") == "DETERMINISTIC", shard_of(n_shards, F.col("flow_id"), F.col("payload"))).when(
        F.col("partition_key_option").isNotNull(), shard_of(n_shards, F.col("path"), F.col("line_number")))
    return sent.select("flow_id", "destination", "path", "line_number", "payload", shard.alias("shard"))


def envelope_json(line: Column | str, names: tuple[str, ...], delimiter: str = " ") -> Column:
    """The JSON object a converting flow sends for a line: the split fields
    under `names`, in order, NULLs written as null."""
    fields = split_fields(line, names, delimiter)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def flow_payload(flow: Flow, line: Column | str = "value") -> Column:
    """What `flow` sends for a line: converted JSON or the raw line."""
    if flow.conversion == CSV_TO_JSON:
        return envelope_json(line, flow.field_names or (), flow.delimiter or " ")
    return F.col(line) if isinstance(line, str) else line


def route_lines(lines: DataFrame, flows: list[Flow], path_col: str = "path") -> DataFrame:
    """One row per (line, matching flow): `destination, path, line_number,
    payload`. Lines matching no flow produce nothing."""
    routes = [F.when(F.col(path_col).rlike(glob_to_regex(f.file_pattern, any_one=False)),
                     F.struct(F.lit(f.destination).alias("destination"),
                              flow_payload(f).alias("payload")))
              for f in flows]
    if not routes:
        return lines.select(F.lit(None).cast("string").alias("destination"), path_col,
                            "line_number", F.lit(None).cast("string").alias("payload")).limit(0)
    matched = F.filter(F.array(*routes), lambda r: r.isNotNull())
    out = lines.select(path_col, "line_number", F.explode(matched).alias("_r"))
    return out.select("_r.destination", path_col, "line_number", "_r.payload")


def shard_of(n_shards: int, *keys: Column, seed: int = 0) -> Column:
    """A shard in [0, n) from a hash of the record's own keys only, so a
    retried task puts every record in the same shard again."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_shards)).cast("int")


def spread_records(records: DataFrame, n_shards: int, key_cols: list[str],
                   seed: int = 0) -> DataFrame:
    """Assign each record a shard from its own keys (never session or
    symbol) and hash-partition the records by shard."""
    out = records.withColumn("shard", shard_of(n_shards, *[F.col(c) for c in key_cols],
                                               seed=seed))
    return out.repartition(n_shards, "shard")


def ship_lines(lines: DataFrame, flow: Flow, n_shards: int = 8) -> DataFrame:
    """Lines of the files `flow` matches as shipped JSON records:
    `path, line_number, json, shard`."""
    matched = lines.where(F.col("path").rlike(glob_to_regex(flow.file_pattern, any_one=False)))
    names = flow.field_names or ("fixlog_timestamp", "fixlog_session", "fixlog_message")
    return matched.select(
        "path", "line_number", envelope_json("value", names, flow.delimiter or " ").alias("json"),
        shard_of(n_shards, F.col("path"), F.col("line_number")).alias("shard"))
