"""End-to-end jobs: sinks, file names with colons, per-session files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import diff
from tapewatch.operators import decode
from tapewatch.plans import jobs
from tapewatch.plans import queries as q
from tapewatch.sources.logs import read_log_files
from tapewatch.sources.records import read_records


def _write_log_files(spark, tables, folder):
    """Write the kept log lines as real files named as the table names them."""
    lines = spark.read.parquet(f"{tables}/fix_log_lines.parquet").dropDuplicates(
        ["path", "line_number"]).orderBy("path", "line_number").collect()
    os.makedirs(folder, exist_ok=True)
    files = {}
    for r in lines:
        name = r.path.rsplit("/", 1)[1]
        files.setdefault(name, []).append(r.value)
    for name, values in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(v + "\n" for v in values))
    return files


def test_read_log_files_with_colons(spark, sf001, scratch):
    files = _write_log_files(spark, sf001, f"{scratch}/logs")
    assert any(":" in name for name in files)
    got = read_log_files(spark, f"{scratch}/logs", "fix.log.*")
    expected = spark.read.parquet(f"{sf001}/fix_log_lines.parquet").dropDuplicates(
        ["path", "line_number"])
    a = [(r.file_name, r.line_number, r.value) for r in got.collect()]
    b = [(r.path.rsplit("/", 1)[1], r.line_number, r.value) for r in expected.collect()]
    assert diff(a, b) == ""


def test_alert_job_writes_all_sinks(spark, sf001, scratch):
    run = jobs.gross_notional_alert_job(spark, f"{sf001}/fix_records.parquet",
                                        f"{scratch}/decoded", f"{scratch}/alerts",
                                        f"{scratch}/quarantine")
    alerts = spark.read.parquet(f"{scratch}/alerts").where(F.col("run_id") == run).drop("run_id")
    assert diff([tuple(r) for r in alerts.collect()],
                [tuple(r) for r in q.gross_notional_alerts(spark, sf001).collect()]) == ""
    assert spark.read.parquet(f"{scratch}/decoded").count() == q.decode_records(spark,
                                                                                sf001).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == \
        q.quarantine_bad_records(spark, sf001).count()


def test_log_file_alert_job(spark, sf001, scratch):
    _write_log_files(spark, sf001, f"{scratch}/logs")
    run = jobs.log_file_alert_job(spark, f"{scratch}/logs", f"{scratch}/decoded",
                                  f"{scratch}/alerts")
    alerts = spark.read.parquet(f"{scratch}/alerts").where(F.col("run_id") == run).drop("run_id")
    assert diff([tuple(r) for r in alerts.collect()],
                [tuple(r) for r in q.log_file_alerts(spark, sf001).collect()]) == ""


def test_upsert_is_idempotent(spark, odd, scratch):
    records = read_records(spark, f"{odd}/fix_records.parquet")
    first, second = records.randomSplit([0.5, 0.5], seed=1)
    table = f"{scratch}/decoded"
    for batch in (first, records, second, first):
        jobs.upsert_decoded(spark, batch, table)
    got = [tuple(r) for r in jobs.read_upserted(spark, table).drop("sequence_range").collect()]
    once = decode.decode_records(records, keep=("shard_id", "sequence_number")).dropDuplicates(["shard_id", "sequence_number"])
    columns = ["shard_id", "sequence_number", *decode.DECODED_SCHEMA.names]
    assert diff(got, [tuple(r) for r in once.select(*columns).collect()]) == ""


def test_upsert_reads_only_the_ranges_of_its_batch(spark, scratch):
    # Records made up for the test; one has no sequence number.
    def batch(*numbers):
        return spark.createDataFrame([(n, "s", "k", None, '{"fixlog_message": "35=D|"}') for n in numbers],
                                     "sequence_number long, shard_id string, partition_key string, arrival_ts timestamp_ntz, data string")

    table = f"{scratch}/decoded"
    for numbers in ((1, 2, 40, 41, None), (2, 3, None, None), (40, 90), (-5, -5), (-5,)):
        jobs.upsert_decoded(spark, batch(*numbers), table, range_bits=4)
    upserted = jobs.read_upserted(spark, table)
    rows = {(r.sequence_range, r.sequence_number) for r in upserted.collect()}
    assert upserted.count() == len(rows) == 8
    assert rows == {(0, 1), (0, 2), (0, 3), (2, 40), (2, 41), (5, 90), (-1, -5), (None, None)}
    read = jobs.keys_in_ranges(upserted, [2, None]).select(F.input_file_name()).distinct().collect()
    assert {r[0].split("sequence_range=")[1].split("/")[0] for r in read} == {"2", "__HIVE_DEFAULT_PARTITION__"}


def test_session_files_are_ordered_and_colon_free(spark, sf001, scratch):
    out = f"{scratch}/restored"
    jobs.restore_log_files_job(spark, f"{sf001}/fix_records.parquet", out)
    ranked = q.restore_log_files(spark, sf001).orderBy("session", "rank").collect()
    by_session = {}
    for r in ranked:
        by_session.setdefault(r.session, []).append(r.line)
    folders = [d for d in glob.glob(f"{out}/session=*") if os.path.isdir(d)]
    assert len(folders) == len(by_session)
    for folder in folders:
        parts = glob.glob(f"{folder}/part-*")
        assert len(parts) == 1 and ":" not in os.path.basename(folder)
        with open(parts[0], encoding="utf-8") as fh:
            lines = fh.read().split("\n")[:-1]
        session = lines[0].split(" ", 2)[1]
        assert lines == by_session[session]


def test_blotter_quality_job_splits_orders(spark, odd, scratch):
    symbols = q.load_symbols(spark, odd)
    jobs.blotter_quality_job(spark, f"{odd}/fix_orders.parquet", symbols, f"{scratch}/clean",
                             f"{scratch}/bad")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad_ids = spark.read.parquet(f"{scratch}/bad").select("order_id").distinct()
    total = spark.read.parquet(f"{odd}/fix_orders.parquet").select("order_id").distinct().count()
    assert clean.count() + bad_ids.count() == total
    assert clean.join(bad_ids, "order_id").count() == 0


def _read_session_files(out):
    files = {}
    for folder in glob.glob(f"{out}/session=*"):
        parts = glob.glob(f"{folder}/part-*")
        assert len(parts) == 1 and ":" not in os.path.basename(folder)
        with open(parts[0], encoding="utf-8") as fh:
            files[os.path.basename(folder)] = fh.read().split("\n")[:-1]
    return files


def test_generate_logs_job(spark, scratch):
    import datetime as dt

    # Made-up symbol file and run list.
    with open(f"{scratch}/symbols.csv", "w", encoding="utf-8") as fh:
        fh.write('Symbol,Name\nAAA,"Alpha, Inc"\nBB.B,Beta\n\nAAA,Alpha\n')
    runs = spark.createDataFrame(
        [(1, "11", "h1", dt.datetime(2024, 3, 4, 9, 0), 1, 30, "index"),
         (2, "22", "h2", dt.datetime(2024, 3, 4, 9, 0, 0, 500), 1, None, "small")],
        "session_id long, pid string, host string, started_at timestamp_ntz, minutes int, "
        "reject_rate int, symbol_set string")
    runs.write.parquet(f"{scratch}/runs")
    jobs.generate_logs_job(spark, f"{scratch}/runs", f"{scratch}/symbols.csv", 3,
                           f"{scratch}/logs")
    files = _read_session_files(f"{scratch}/logs")
    assert set(files) == {"session=11@h1", "session=22@h2"}
    for lines in files.values():
        assert len(lines) == 2 * (60000 // 7 + 1)
        times = [line.split(" ", 1)[0] for line in lines]
        assert times == sorted(times)
    symbols = {line.split("|55=")[1].split("|")[0] for line in files["session=11@h1"]}
    assert symbols == {"AAA", "BB.B"}


def test_orders_to_fix_logs_job(spark, odd, scratch):
    jobs.orders_to_fix_logs_job(spark, f"{odd}/fix_orders.parquet", f"{scratch}/out")
    files = _read_session_files(f"{scratch}/out")
    expected = q.orders_to_fix_logs(spark, odd).collect()
    assert sum(len(v) for v in files.values()) == len(expected)
    for lines in files.values():
        times = [line.split(" ", 1)[0] for line in lines]
        assert times == sorted(times)


def test_decode_job_sets_aside_only_what_it_cannot_decode(spark, data_root, scratch):
    records = f"{data_root}/odd/fix_records.parquet"
    jobs.decode_records_job(spark, records, f"{scratch}/decoded", f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert {row.reason for row in bad.select("reason").distinct().collect()} == {"not_json"}
    assert spark.read.parquet(f"{scratch}/decoded").count() + bad.count() == spark.read.parquet(records).count()
