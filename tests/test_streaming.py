"""Stream pumps equal their batch queries across micro-batches, late
files and restarts from the checkpoint."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from tapewatch.operators.rolling import rolling_gross
from tapewatch.plans import queries as q
from tapewatch.plans.streams import end_input, make_dirs
from tapewatch.sources.folders import finished_folders
from tapewatch.sources.records import read_records
from tapewatch.streaming import logs, pumps, sessions
from tapewatch.streaming.rolling import rocksdb_state, rolling_gross_stream


def _split_records(spark, tables, folder, parts):
    """Write the records table as `parts` files in arrival order."""
    records = read_records(spark, f"{tables}/fix_records.parquet")
    ranked = records.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("arrival_ts", "sequence_number")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, source):
    for p in paths:
        for f in spark.read.parquet(p).inputFiles():
            local = f.replace("file://", "").replace("file:", "")
            name = local.rsplit("/", 1)[1]
            target = f"{source}/{p.rsplit('/', 1)[1]}-{name}"
            with open(local, "rb") as src, open(target + ".tmp", "wb") as dst:
                dst.write(src.read())
            # Files appear in the watched folder whole, as a shipper rotates them.
            os.rename(target + ".tmp", target)


def _wait_flushed(query, year="2199"):
    query.processAllAvailable()
    deadline = time.time() + 300
    while time.time() < deadline:
        if any((p.get("eventTime", {}).get("watermark") or "") >= year
               for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.processAllAvailable()


def test_rolling_stream_survives_restart(spark, sf001, scratch):
    paths = _split_records(spark, sf001, f"{scratch}/split", 4)
    source, markers = f"{scratch}/source", f"{scratch}/markers"
    make_dirs(spark, source)
    make_dirs(spark, markers)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"

    def start():
        return pumps.start_rolling(spark, source, sink, markers, ckpt, trigger="100 milliseconds",
                                   name_glob="*.parquet", max_files_per_trigger=1)

    _feed(spark, paths[:2], source)
    first = start()
    first.processAllAvailable()
    first.stop()
    _feed(spark, paths[2:], source)
    second = start()
    second.processAllAvailable()
    end_input(spark, markers)
    _wait_flushed(second)
    second.stop()
    got = [tuple(r) for r in spark.read.parquet(sink).collect()]
    expected = [tuple(r) for r in q.rolling_gross(spark, sf001).select(
        "Symbol", "event_time", "fixlog_session", "fixlog_message", "TotalGrossQuantity",
        "TotalGrossNotional", "TotalGrossOrderCount").collect()]
    assert diff(got, expected) == ""


def test_decode_and_dedupe_streams_survive_restart(spark, odd, scratch):
    paths = _split_records(spark, odd, f"{scratch}/split", 3)
    source = f"{scratch}/source"
    make_dirs(spark, source)
    _feed(spark, paths[:1], source)
    for round_ in range(2):
        queries = pumps.start_decode(spark, source, f"{scratch}/decoded", f"{scratch}/bad",
                                     f"{scratch}/ckpt", trigger="100 milliseconds",
                                     name_glob="*.parquet", max_files_per_trigger=1)
        queries.append(pumps.start_dedupe(spark, source, f"{scratch}/deduped",
                                          f"{scratch}/ckpt-dedupe", trigger="100 milliseconds",
                                          name_glob="*.parquet"))
        for query in queries:
            query.processAllAvailable()
            query.stop()
        if round_ == 0:
            _feed(spark, paths[1:], source)
    decoded = [tuple(r) for r in spark.read.parquet(f"{scratch}/decoded").collect()]
    assert diff(decoded, [tuple(r) for r in q.decode_records(spark, odd).collect()]) == ""
    deduped = [tuple(r) for r in spark.read.parquet(f"{scratch}/deduped").collect()]
    assert diff(deduped, [tuple(r) for r in q.dedupe_records(spark, odd).collect()]) == ""
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == q.quarantine_bad_records(spark, odd).where(
        "reason = 'not_json'").count()


def test_alert_chain_survives_restarts(spark, odd, scratch):
    paths = _split_records(spark, odd, f"{scratch}/split", 3)
    source, markers = f"{scratch}/source", f"{scratch}/markers"
    make_dirs(spark, source)
    make_dirs(spark, markers)
    decoded, alerts, ckpt = f"{scratch}/decoded", f"{scratch}/alerts", f"{scratch}/ckpt"
    fast = "100 milliseconds"

    def start_decode():
        return pumps.start_decoded_sink(spark, source, decoded, ckpt, trigger=fast,
                                        name_glob="*.parquet")

    def start_alerts():
        return pumps.start_alerts_from_decoded(spark, decoded, alerts, markers, ckpt,
                                               trigger=fast)

    _feed(spark, paths[:1], source)
    decode_q, alert_q = pumps.start_alert_chain(spark, source, decoded, alerts, markers, ckpt,
                                                trigger=fast, name_glob="*.parquet")
    decode_q.processAllAvailable()
    alert_q.processAllAvailable()
    alert_q.stop()
    _feed(spark, paths[1:2], source)
    decode_q.processAllAvailable()
    decode_q.stop()
    _feed(spark, paths[2:], source)
    alert_q = start_alerts()
    decode_q = start_decode()
    decode_q.processAllAvailable()
    alert_q.processAllAvailable()
    end_input(spark, markers)
    _wait_flushed(alert_q)
    alert_q.stop()
    decode_q.stop()
    got = [tuple(r) for r in spark.read.parquet(alerts).collect()]
    assert diff(got, [tuple(r) for r in q.gross_notional_alerts(spark, odd).collect()]) == ""
    got_decoded = [tuple(r) for r in spark.read.parquet(decoded).collect()]
    assert diff(got_decoded, [tuple(r) for r in q.decode_records(spark, odd).collect()]) == ""


def test_session_stats_and_minute_buckets_survive_restart(spark, odd, scratch):
    paths = _split_records(spark, odd, f"{scratch}/split", 2)
    source, markers = f"{scratch}/source", f"{scratch}/markers"
    make_dirs(spark, source)
    make_dirs(spark, markers)
    fast = "100 milliseconds"

    def start():
        return [sessions.start_session_stats(spark, pumps.read_record_stream(spark, source, "*.parquet"), f"{scratch}/stats",
                                             f"{scratch}/ck1", trigger=fast),
                pumps.start_minute_buckets(spark, source, f"{scratch}/minutes", markers,
                                           f"{scratch}/ck2", trigger=fast, name_glob="*.parquet")]

    _feed(spark, paths[:1], source)
    for query in start():
        query.processAllAvailable()
        query.stop()
    _feed(spark, paths[1:], source)
    stats_q, minutes_q = start()
    stats_q.processAllAvailable()
    minutes_q.processAllAvailable()
    end_input(spark, markers)
    _wait_flushed(minutes_q)
    stats_q.stop()
    minutes_q.stop()
    stats = [tuple(r) for r in sessions.read_session_stats(spark, f"{scratch}/stats").collect()]
    assert diff(stats, [tuple(r) for r in q.session_stats(spark, odd).collect()]) == ""
    minutes = spark.read.parquet(f"{scratch}/minutes")
    expected = q.notional_per_minute(spark, odd)
    assert diff([tuple(r) for r in minutes.select(*expected.columns).collect()],
                [tuple(r) for r in expected.collect()]) == ""


def test_a_trigger_writes_only_the_sessions_it_changed(spark, scratch):
    # Records made up for the test: batch n has a message of session n and one of a session that all batches have.
    source, sink = f"{scratch}/source", f"{scratch}/stats"
    make_dirs(spark, source)
    schema = "sequence_number long, shard_id string, partition_key string, arrival_ts timestamp_ntz, data string"

    def feed(batches):
        records = pumps.read_record_stream(spark, source, "*.parquet")
        query = sessions.start_session_stats(spark, records, sink, f"{scratch}/ck", trigger="100 milliseconds", merge_every=3)
        for n in batches:
            rows = [(n, "s", "k", None, f'{{"fixlog_session": "{who}", "fixlog_message": "35=D|"}}') for who in (f"own{n}", "shared")]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
            query.processAllAvailable()
        query.stop()

    feed(range(8))
    changed, merged = (finished_folders(spark, f"{sink}/{kind}") for kind in ("changed", "merged"))
    assert set(changed) == {"3", "4", "5", "6", "7"} and set(merged) == {"2", "5"}
    assert {r.session for r in spark.read.parquet(changed["7"]).collect()} == {"own7", "shared"}
    feed(range(8, 10))
    counts = {r.session: r.total_msgs for r in sessions.read_session_stats(spark, sink).collect()}
    assert counts == {"shared": 10} | {f"own{n}": 1 for n in range(10)}
    again = sessions.current_totals(spark, sink, merging=8)
    assert {r.session: r.total_msgs for r in again.collect()} == counts
    assert sessions.read_session_stats(spark, f"{scratch}/nothing").count() == 0


# Orders made up for the test.
ORDERS = [("A", 100, "10.00", "2024-03-01 09:59:30"), ("A", None, None, "2024-03-01 10:00:29.999"), ("A", 300, "0.01", "2024-03-01 10:00:30"),
          ("A", 300, "0.01", "2024-03-01 10:00:30"), (None, None, None, "2024-03-01 10:00:00"), (None, 7, "1.00", "2024-03-01 10:00:01"), ("B", 5, None, "2024-03-01 10:00:00"),
          ("A", 1, "9999999999999999.99", "2024-03-01 10:04:59.999"), ("A", 2, "9999999999999999.99", "2024-03-01 10:05:59.999"),
          ("A", 1, "1.00", "2199-12-31 23:59:59"), ("B", 1, "2.00", "2200-01-01 00:00:00"), ("A", 4, "3.00", "2700-05-05 05:05:05"), ("A", 5, "4.00", "9999-12-31 23:59:59.999")]


def test_orders_of_any_date_are_emitted_with_their_frames(spark, scratch):
    columns = "Symbol string, Quantity int, Notional decimal(18,2), fixlog_session string, fixlog_message string, event_time timestamp_ntz"
    orders = spark.createDataFrame([(s, q, n, "p@h", f"m{i}", t) for i, (s, q, n, t) in enumerate(ORDERS)],
                                   "Symbol string, Quantity int, n string, fixlog_session string, fixlog_message string, t string")
    orders = orders.selectExpr("Symbol", "Quantity", "cast(n as decimal(18,2)) Notional", "fixlog_session", "fixlog_message", "cast(t as timestamp_ntz) event_time")
    source = f"{scratch}/orders"
    orders.coalesce(1).write.parquet(source)
    stream = spark.readStream.schema(columns).parquet(source)
    with rocksdb_state(spark):
        query = rolling_gross_stream(stream).writeStream.option("checkpointLocation", f"{scratch}/ck").format("parquet").option(
            "path", f"{scratch}/sink").trigger(processingTime="100 milliseconds").start()
    query.processAllAvailable()
    end_input(spark, source)
    _wait_flushed(query, "2201")
    query.stop()
    found = spark.read.parquet(f"{scratch}/sink")
    plain = rolling_gross(orders).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect())) and found.count() == len(ORDERS)


def test_flows_are_served_from_log_files_across_a_restart(spark, scratch):
    # Made-up flows and log files, one with colons in its name.
    flows = spark.createDataFrame([(1, "*/fix.log.*", "json", "RANDOM", 1000, "CSVTOJSON", ["t", "rest"], " "), (2, "*/fix.log.__*", "raw", None, None, None, None, None),
                                   (3, "*", "all", "DETERMINISTIC", 70_000, None, None, None)],
                                  "flow_id int, file_pattern string, destination string, partition_key_option string, max_buffer_age_ms int, conversion string, field_names array<string>, delimiter string")
    watched = f"{scratch}/watched"
    os.makedirs(watched)

    def serve():
        for query in logs.start_flows(spark, logs.stream_logs(spark, watched), flows, f"{scratch}/sink", f"{scratch}/ck", available_now=True):
            query.awaitTermination()
            assert query.exception() is None
        return sorted((r.flow_id, r.destination, r.path.rsplit("/", 1)[1], r.line_number, r.payload) for r in logs.read_delivered(spark, f"{scratch}/sink").collect())

    names = ["fix.log.2024-03-07T10:09:06.1", "fix.log.__2024-03-07T10:09:06.1"]
    expected = []
    for name in names:
        with open(f"{watched}/{name}", "w") as file:
            file.write("t1 a b\nt2\n")
        expected += [(1, "json", name, 1, '{"t":"t1","rest":"a b"}'), (1, "json", name, 2, '{"t":"t2","rest":null}'), (3, "all", name, 1, "t1 a b"), (3, "all", name, 2, "t2")]
        expected += [(2, "raw", name, 1, "t1 a b"), (2, "raw", name, 2, "t2")] if "__" in name else []
        assert serve() == sorted(expected)
    assert serve() == sorted(expected)
    assert len(os.listdir(f"{scratch}/ck")) == 3
