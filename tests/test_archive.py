"""The archive by date, the shipping audit and sized synthetic runs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tapewatch.operators import archive, synth
from tapewatch.plans import queries as q
from tapewatch.sources.records import read_records


def test_archiving_a_date_again_leaves_the_others(spark, odd, scratch):
    records = read_records(spark, f"{odd}/fix_records.parquet")
    archive.archive_decoded(records, f"{scratch}/a")

    def state():
        found = archive.read_archive(spark, f"{scratch}/a")
        return {f for f in found.inputFiles()}, sorted(map(str, archive.archive_manifest(found).collect()))

    files, manifest = state()
    date = archive.read_archive(spark, f"{scratch}/a").agg(F.min("log_date").cast("string")).first()[0]
    archive.archive_decoded(records.where(F.col("data").contains(date)), f"{scratch}/a")
    again, same = state()
    assert same == manifest and {f for f in files if date not in f} == {f for f in again if date not in f}
    assert not {f for f in files if date in f} & again


def test_audit_tells_intact_altered_and_missing_lines(spark):
    # Made-up lines and records.
    lines = [("p", 1, "t s m one"), ("p", 1, "t s m one"), ("p", 2, "t s two"), ("p", 3, "t s three"), ("p", 4, "t"), ("p", 5, "u"), ("p", 6, "t s M one")]
    shipped = [{"fixlog_timestamp": "t", "fixlog_session": "s", "fixlog_message": "m one"}, {"fixlog_timestamp": "t", "fixlog_session": "x", "fixlog_message": "two"},
               {"fixlog_timestamp": "t", "fixlog_session": None, "fixlog_message": None}]
    records = spark.createDataFrame([(i, "s", "k", json.dumps(x)) for i, x in enumerate(shipped * 2)], "sequence_number long, shard_id string, partition_key string, data string")
    records = records.withColumn("arrival_ts", F.lit("2024-01-01").cast("timestamp_ntz"))
    found = archive.shipping_audit(spark.createDataFrame(lines, "path string, line_number long, value string"), records).collect()
    assert sorted((r.line_number, r.status) for r in found) == [(2, "altered"), (3, "missing"), (5, "missing"), (6, "missing")]


def test_runs_sized_by_count_and_by_symbol_list(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/fix_sessions.parquet").count()
    three, five = (q.generate_orders_by_count(spark, sf001, count=n) for n in (3, 5))
    assert three.count() == 3 * runs and five.where("seq <= 3").exceptAll(three).count() == 0
    each = q.generate_orders_per_symbol(spark, sf001)
    listed = [r.ticker for r in q.load_symbols(spark, sf001).orderBy("symbol_idx").collect()]
    kinds = {tuple(r.s) for r in each.groupBy("session_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("seq", "symbol"))), lambda x: x["symbol"]).alias("s")).collect()}
    assert kinds <= {tuple(listed), synth.PRESET_SYMBOLS} and each.select("session_id").distinct().count() == runs
