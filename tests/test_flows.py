"""Globs, shipper flows, JSON envelopes and shards."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from tapewatch.functions.globs import glob_to_regex
from tapewatch.operators.flows import Flow, route, route_lines, ship_lines, spread_records
from tapewatch.sources.logs import lines_in_folder


def test_glob_semantics():
    full = re.compile(glob_to_regex("/tmp/fix.log.*"))
    assert full.match("/tmp/fix.log.2024-03-07T10:09:06.121126")
    assert full.match("/tmp/fix.log.__2024/x")
    assert not full.match("/tmp/fixxlog.1")
    name = re.compile(glob_to_regex("fix.log.?", star_crosses_slash=False))
    assert name.match("fix.log.1") and not name.match("fix.log.12")
    assert not re.compile(glob_to_regex("a*", star_crosses_slash=False)).match("a/b")


def _lines(spark):
    # Made-up log lines, including a blank line, a carriage return and accents.
    rows = [("/tmp/fix.log.A", 1, "2024-01-01T00:00:00.001 1@h 8=FIX4.4|35=D|58=two words|"),
            ("/tmp/fix.log.A", 2, ""),
            ("/tmp/fix.log.__A", 1, "t s m\r"),
            ("/tmp/other", 1, "x y"),
            ("/tmp/sub/fix.log.B", 1, "x y z"),
            ("/tmp/fix.log.C", 1, "only-one-field")]
    return spark.createDataFrame(rows, "path string, line_number long, value string")


FLOW_JSON = Flow(1, "/tmp/fix.log.*", "stream", "CSVTOJSON",
                 ("fixlog_timestamp", "fixlog_session", "fixlog_message"), " ")
FLOW_RAW = Flow(2, "/tmp/fix.log.__*", "archive", None, None, None)


def test_route_and_ship(spark):
    lines = _lines(spark)
    routed = sorted((r.destination, r.path, r.line_number, r.payload)
                    for r in route_lines(lines, [FLOW_JSON, FLOW_RAW]).collect())
    assert [(d, p) for d, p, _, _ in routed] == [
        ("archive", "/tmp/fix.log.__A"), ("stream", "/tmp/fix.log.A"), ("stream", "/tmp/fix.log.A"),
        ("stream", "/tmp/fix.log.C"), ("stream", "/tmp/fix.log.__A")]
    shipped = {(r.path, r.line_number): r for r in ship_lines(lines, FLOW_JSON, 4).collect()}
    first = json.loads(shipped[("/tmp/fix.log.A", 1)].json)
    assert list(first) == list(FLOW_JSON.field_names)
    assert first["fixlog_message"] == "8=FIX4.4|35=D|58=two words|"
    assert json.loads(shipped[("/tmp/fix.log.A", 2)].json) == {
        "fixlog_timestamp": "", "fixlog_session": None, "fixlog_message": None}
    assert json.loads(shipped[("/tmp/fix.log.__A", 1)].json)["fixlog_message"] == "m\r"
    assert json.loads(shipped[("/tmp/fix.log.C", 1)].json)["fixlog_session"] is None
    assert ("/tmp/sub/fix.log.B", 1) not in shipped
    assert all(0 <= r.shard < 4 for r in shipped.values())
    again = {(r.path, r.line_number): r.shard
             for r in ship_lines(lines.repartition(3), FLOW_JSON, 4).collect()}
    assert again == {k: r.shard for k, r in shipped.items()}


SETTINGS = "flow_id int, file_pattern string, destination string, partition_key_option string, max_buffer_age_ms int, conversion string, field_names array<string>, delimiter string"


def test_route_equals_the_projection_for_any_table_of_flows(spark):
    # Made-up flows: special characters of patterns, one that matches all files, one none.
    flows = [(1, "/tmp/fix.log.*", "stream", "RANDOM", 1000, "CSVTOJSON", ["a", "b\"c", "d"], None), (2, "*", "all", None, None, None, None, None),
             (3, "/tmp/*.B", "b", "DETERMINISTIC", 5, "CSVTOJSON", ["x", "y"], "."), (4, "/tmp/fix_log.*", "none", None, None, None, None, None),
             (5, "/tmp/other", "exact", None, None, "CSVTOJSON", None, " ")]
    flows += [(i, f"/tmp/none.{i}", "none", None, None, None, None, None) for i in range(10, 12_000)]
    lines = _lines(spark).union(_lines(spark).limit(1))
    found = route(lines, spark.createDataFrame(flows, SETTINGS), 4).collect()
    plain = route_lines(lines, [Flow(f[0], f[1], f[2], f[5], tuple(f[6]) if f[6] else None, f[7]) for f in flows[:5]])
    assert sorted((r.destination, r.path, r.line_number, r.payload) for r in found) == sorted(map(tuple, plain.collect()))
    assert {r.flow_id for r in found if r.shard is None} == {2, 5} and all(r.shard in range(4) for r in found if r.flow_id in (1, 3))


def test_spread_records_is_stable(spark):
    records = spark.range(0, 1000).select(F.col("id").alias("sequence_number"),
                                          F.lit("shard-1").alias("shard_id"))
    a = spread_records(records, 8, ["shard_id", "sequence_number"])
    b = spread_records(records.repartition(7), 8, ["shard_id", "sequence_number"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("shard").distinct().count() == 8


def test_lines_in_folder(spark):
    got = sorted(r.file_name for r in lines_in_folder(_lines(spark), "/tmp", "fix.log.*")
                 .select("file_name").distinct().collect())
    assert got == ["fix.log.A", "fix.log.C", "fix.log.__A"]
