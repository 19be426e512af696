"""Encoding orders as FIX lines and generating synthetic runs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from tapewatch.operators import encode, synth
from tapewatch.operators.decode import decode_messages
from tapewatch.sources.logs import split_envelope
from tapewatch.sources.symbols import load_symbols

ORDER_SCHEMA = ("pid string, host string, seq long, t0 timestamp_ntz, symbol string, "
                "quantity int, price decimal(18,2), side int, reply string")

GOLDEN = [
    "2024-01-01T00:00:00.001 18000@10-0-0-1 8=FIX4.4|9=188|35=D|34=1|49=CLIENT_18000_10-0-0-1|"
    "56=BROKER_18000_10-0-0-1|52=2024-01-01T00:00:00.001|11=0000000001|38=6700|40=2|44=5481.64|"
    "54=2|55=NFLX|59=0|58=NewOrderSingle|60=2024-01-01T00:00:00.000|10=000|",
    "2024-01-01T00:00:00.007 18000@10-0-0-1 8=FIX4.4|9=272|35=8|34=1|49=BROKER_18000_10-0-0-1|"
    "56=CLIENT_18000_10-0-0-1|52=2024-01-01T00:00:00.007|37=0000000001|41=0000000001|"
    "17=0000000001|39=2|150=F|151=0|14=6700|32=6700|6=5481.64|31=5481.64|38=6700|40=2|"
    "44=5481.64|54=2|55=NFLX|59=0|58=ExecReportFilled|60=2024-01-01T00:00:00.006|10=000|",
    "2024-01-01T00:00:06.501 18002@10-0-0-3 8=FIX4.4|9=188|35=D|34=7|49=CLIENT_18002_10-0-0-3|"
    "56=BROKER_18002_10-0-0-3|52=2024-01-01T00:00:06.501|11=0000000007|38=6400|40=2|44=8410.56|"
    "54=1|55=NFLX|59=0|58=NewOrderSingle|60=2024-01-01T00:00:06.500|10=000|",
    "2024-01-01T00:00:06.507 18002@10-0-0-3 8=FIX4.4|9=219|35=j|34=7|49=BROKER_18002_10-0-0-3|"
    "56=CLIENT_18002_10-0-0-3|52=2024-01-01T00:00:06.507|37=0000000007|41=0000000007|38=6400|"
    "40=2|44=8410.56|54=1|55=NFLX|59=0|45=7|372=D|380=0|58=BusinessReject|"
    "60=2024-01-01T00:00:06.506|10=000|",
]


def _orders(spark):
    rows = [("18000", "10-0-0-1", 1, dt.datetime(2024, 1, 1), "NFLX", 6700, Decimal("5481.64"),
             2, "8"),
            ("18002", "10-0-0-3", 7, dt.datetime(2024, 1, 1, 0, 0, 6, 500000), "NFLX", 6400,
             Decimal("8410.56"), 1, "j")]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_golden_lines(spark):
    lines = encode.encode_orders(_orders(spark), F.col("reply"))
    got = [r.line for r in lines.orderBy("log_time", "seq", "kind").collect()]
    assert got == GOLDEN


def test_round_trip_and_body_length(spark):
    lines = encode.encode_orders(_orders(spark), F.col("reply"))
    decoded = decode_messages(split_envelope(lines.select(F.col("line").alias("value"))))
    rows = decoded.collect()
    assert [r.Quantity for r in rows].count(6700) == 2
    assert {r.Price for r in rows} == {Decimal("5481.64"), Decimal("8410.56")}
    for line in GOLDEN:
        message = line.split(" ", 2)[2]
        body = message[message.index("|35=") + 1: message.rindex("10=")]
        assert int(message.split("|")[1][2:]) == len(body)


def test_ten_digit_ids_never_truncate(spark):
    df = spark.createDataFrame([(1,), (12345678901,)], "n long")
    assert [r.q for r in df.select(encode.ten_digits(F.col("n")).alias("q")).collect()] == [
        "0000000001", "12345678901"]


def _runs(spark):
    # Made-up run list: one preset run, one index run with a high reject rate.
    rows = [(1, "100", "h-1", dt.datetime(2024, 3, 4, 9, 0), 1, None, "small"),
            (2, "200", "h-2", dt.datetime(2024, 3, 4, 9, 0, 0, 123456), 2, 60, "index"),
            (3, "300", "", dt.datetime(2024, 3, 4, 10, 0), None, 150, "index")]
    return spark.createDataFrame(rows, "session_id long, pid string, host string, "
                                       "started_at timestamp_ntz, minutes int, reject_rate int, "
                                       "symbol_set string")


def _symbols(spark):
    lines = spark.createDataFrame([(1, "Symbol,Name"), (2, "AAA,Alpha"), (3, "BB.B,Beta"),
                                   (4, ""), (5, "AAA,Alpha again")], "line_no int, line string")
    return load_symbols(lines)


def test_generated_orders(spark):
    orders = synth.generate_orders(_runs(spark), _symbols(spark), seed=7)
    counts = {r.session_id: r["count"] for r in orders.groupBy("session_id").count().collect()}
    assert counts == {1: 60000 // 7 + 1, 2: 120000 // 7 + 1, 3: 600000 // 7 + 1}
    stats = orders.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"),
                       F.min("side"), F.max("side"),
                       F.sum((F.col("quantity") % 100 != 0).cast("int"))).first()
    assert stats[0] >= 100 and stats[1] <= 10000 and stats[6] == 0
    assert stats[2] >= Decimal("5.00") and stats[3] <= Decimal("10000.99")
    assert (stats[4], stats[5]) == (1, 2)
    small = {r.symbol for r in orders.where("session_id = 1").select("symbol").distinct().collect()}
    assert small == {"AMZN", "GOOG", "NFLX", "F"}
    index = {r.symbol for r in orders.where("session_id = 2").select("symbol").distinct().collect()}
    assert index == {"AAA", "BB.B"}
    first = orders.where("session_id = 2 AND seq = 2").first()
    assert first.t0 == dt.datetime(2024, 3, 4, 9, 0, 0, 130456)


def test_generation_ignores_partitioning(spark):
    a = synth.generate_orders(_runs(spark), _symbols(spark), seed=3)
    b = synth.generate_orders(_runs(spark).repartition(5), _symbols(spark).repartition(3),
                              seed=3, chunk=777)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generated_logs_are_consistent(spark):
    lines = synth.generate_logs(_runs(spark), _symbols(spark), seed=11)
    decoded = decode_messages(split_envelope(lines.select("session", "seq", "kind",
                                                          F.col("line").alias("value"))),
                              keep=("session", "seq", "kind"))
    decoded = decoded.withColumns({
        "t11": F.regexp_extract("fixlog_message", r"\|11=([0-9]+)\|", 1),
        "t41": F.regexp_extract("fixlog_message", r"\|41=([0-9]+)\|", 1),
        "t34": F.regexp_extract("fixlog_message", r"\|34=([0-9]+)\|", 1).cast("long")})
    orders = decoded.where("kind = 0")
    replies = decoded.where("kind = 1")
    paired = orders.alias("o").join(replies.alias("r"), ["session", "seq"])
    assert paired.where("o.t11 <> r.t41").count() == 0
    assert paired.count() == orders.count() == replies.count()
    gaps = decoded.groupBy("session", "kind").agg(
        (F.max("t34") - F.min("t34") + 1 - F.count_distinct("t34")).alias("gap"))
    assert gaps.where("gap <> 0").count() == 0
    types = {(r.session, r.MessageType): r["count"]
             for r in replies.groupBy("session", "MessageType").count().collect()}
    assert ("100@h-1", "BusinessReject") not in types
    assert ("300@", "Execution") not in types
    n, p = types[("200@h-2", "BusinessReject")] + types[("200@h-2", "Execution")], 60 / 101
    assert abs(types[("200@h-2", "BusinessReject")] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_inject_rejects_rate(spark):
    orders = spark.range(0, 20000).select(
        F.col("id").alias("order_id"), (F.col("id") % 4).alias("session_id"))
    runs = spark.createDataFrame([(0, None), (1, 25), (2, 101), (3, -5)],
                                 "session_id long, reject_rate int")
    out = synth.inject_rejects(orders.union(orders), runs, seed=5)
    assert out.count() == 20000
    rejects = {r.session_id: r["count"] for r in
               out.where("reply_type = 'j'").groupBy("session_id").count().collect()}
    assert 0 not in rejects and 3 not in rejects and rejects[2] == 5000
    n, p = 5000, 25 / 101
    assert abs(rejects[1] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
