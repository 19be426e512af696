"""Inputs at the edge of what is accepted, with results worked out by hand."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tapewatch.functions.globs import glob_to_regex
from tapewatch.functions.times import epoch_micros, format_log_time, from_epoch_micros, parse_log_time, to_minute
from tapewatch.operators.market import approx_top_symbols
from tapewatch.operators.rolling import trailing_totals
from tapewatch.plans import queries, streams
from tapewatch.sources.records import bind_envelopes


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_record_is_one_json_object_and_nothing_else(spark):
    # Damaged text made up for the test.
    accepted = {'{"fixlog_session":"a"}': "fixlog", ' {"rawFix":"m","x":1} ': "legacy", "{}": "none", '{"fixlog_session":"a"} xyz': None, '{"fixlog_session":"a"}{"b":1}': None,
                '{"a":"1"},{"b":"2"}': None, '{"fixlog_session":"a"': None, "": None, "7": None, "null": None}
    rows = bind_envelopes(spark.createDataFrame([(text,) for text in accepted], "data string")).collect()
    assert {row.data: row.name_set for row in rows} == accepted
    assert all(row.is_object == (accepted[row.data] is not None) for row in rows)


def test_log_times_keep_the_hour_that_clocks_skip(spark, zone):
    text = ["2024-03-10T02:30:00.120", "2024-03-10T03:30:00.000", "1969-12-31T23:59:59.999", "2024-03-10T02:30:00.120\n", "2024-03-10T02:30:00.12"]
    time = parse_log_time("t")
    rows = spark.createDataFrame([(t,) for t in text], "t string").select(
        format_log_time(time).alias("same"), epoch_micros(time).alias("us"), (from_epoch_micros(epoch_micros(time)) == time).alias("back"), format_log_time(to_minute(time)).alias("minute")).collect()
    assert [row.same for row in rows] == [*text[:3], None, None]
    assert [row.us for row in rows] == [1710037800120000, 1710041400000000, -1000, None, None]
    assert [row.back for row in rows[:3]] == [True] * 3
    assert rows[0].minute == "2024-03-10T02:30:00.000" and rows[2].minute == "1969-12-31T23:59:00.000"


def test_a_question_mark_in_a_flow_is_literal():
    assert re.match(glob_to_regex("/a?", any_one=False), "/a?") and not re.match(glob_to_regex("/a?", any_one=False), "/ab")


def test_a_symbol_at_exactly_the_share_is_listed(spark):
    orders = spark.createDataFrame([("A",)] * 7 + [("B",)] * 93, "Symbol string").withColumn("MessageType", F.lit("NewOrderSingle"))
    assert {row.Symbol for row in approx_top_symbols(orders, share=0.07).collect()} == {"A", "B"}


def test_the_least_quantity_leaves_the_window(spark):
    rows = spark.createDataFrame([("A", "2024-01-01 10:00:00", -(2**31)), ("A", "2024-01-01 10:02:00", 5)], "s string, t string, q int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    assert {row.total for row in trailing_totals(rows, ["s"], "t", {"total": "q"}, "n").collect()} == {-(2**31), 5}


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/fix_records.parquet").repartition(3).write.parquet(f"{scratch}/fix_records.parquet")
    streamed, batch = streams.stream_decode(spark, scratch), queries.decode_records(spark, scratch)
    assert streamed.count() == batch.count() > 0


def test_reports_send_no_message_text_through_the_window(spark, sf001):
    for report in (queries.alerts_by_session, queries.alert_counts_by_symbol, queries.peak_rolling_notional, queries.alert_limit_sweep, queries.approx_rolling_notional_quantiles):
        plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        window = next(line for line in plan.splitlines() if "Window" in line)
        assert "fixlog_message" not in window and "fixlog_message" not in plan.split(window)[0]
