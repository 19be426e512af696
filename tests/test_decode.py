"""Decoding: golden lines, malformed messages, envelopes and log times."""

from __future__ import annotations

from decimal import Decimal

from tapewatch.functions.times import parse_log_time
from tapewatch.operators.decode import decode_messages
from tapewatch.sources.records import bind_envelopes, quarantine_reason

GOLDEN_MESSAGES = [
    "8=FIX4.4|9=188|35=D|34=1|49=CLIENT_18000_10-0-0-1|56=BROKER_18000_10-0-0-1|"
    "52=2024-01-01T00:00:00.001|11=0000000001|38=6700|40=2|44=5481.64|54=2|55=NFLX|59=0|"
    "58=NewOrderSingle|60=2024-01-01T00:00:00.000|10=000|",
    "8=FIX4.4|9=272|35=8|34=1|49=BROKER_18000_10-0-0-1|56=CLIENT_18000_10-0-0-1|"
    "52=2024-01-01T00:00:00.007|37=0000000001|41=0000000001|17=0000000001|39=2|150=F|151=0|"
    "14=6700|32=6700|6=5481.64|31=5481.64|38=6700|40=2|44=5481.64|54=2|55=NFLX|59=0|"
    "58=ExecReportFilled|60=2024-01-01T00:00:00.006|10=000|",
    "8=FIX4.4|9=219|35=j|34=7|49=BROKER_18002_10-0-0-3|56=CLIENT_18002_10-0-0-3|"
    "52=2024-01-01T00:00:06.507|37=0000000007|41=0000000007|38=6400|40=2|44=8410.56|54=1|"
    "55=NFLX|59=0|45=7|372=D|380=0|58=BusinessReject|60=2024-01-01T00:00:06.506|10=000|",
]


def _decode(spark, messages):
    env = spark.createDataFrame([(i, "2024-01-01T00:00:00.000", "s@h", m)
                                 for i, m in enumerate(messages)],
                                "i int, fixlog_timestamp string, fixlog_session string, "
                                "fixlog_message string")
    return {r["i"]: r for r in decode_messages(env, keep=("i",)).collect()}


def test_golden_lines_decode(spark):
    rows = _decode(spark, GOLDEN_MESSAGES)
    got = [(r.MessageType, r.Symbol, r.Text, r.Quantity, r.Price, r.Notional, r.Side, r.SideSign)
           for _, r in sorted(rows.items())]
    assert got == [
        ("NewOrderSingle", "NFLX", "NewOrderSingle", 6700, Decimal("5481.64"),
         Decimal("36726988.00"), "Sell", -1),
        ("Execution", "NFLX", "ExecReportFilled", 6700, Decimal("5481.64"),
         Decimal("36726988.00"), "Sell", -1),
        ("BusinessReject", "NFLX", "BusinessReject", 6400, Decimal("8410.56"),
         Decimal("53827584.00"), "Buy", 1),
    ]


def test_malformed_messages(spark):
    cases = [
        "|35=AE|55=BRK.B|58=Two words|38=100|44=12.|54=5|",
        "|35=D|55=BRK-B|58=Ok.|38=1.5|44=-1.00|54=1|",
        "35=D|55=A|55=B|38=100|44=1..2|54=2|",
        "|35=j|155=X|38=2147483648|44=1.005|54=2",
        "|35=8|55=a1|55=F|38=200|44=.5|54=2|",
        "|35=d|55=ZZ|38=|44=|54=|",
    ]
    rows = _decode(spark, cases)
    got = [(r.MessageType, r.Symbol, r.Text, r.Quantity, r.Price, r.Notional, r.Side, r.SideSign)
           for _, r in sorted(rows.items())]
    assert got == [
        ("Other", "BRK.B", None, 100, Decimal("12.00"), Decimal("1200.00"), "Other", None),
        ("NewOrderSingle", None, "Ok.", None, None, None, "Buy", 1),
        ("Other", "A", None, 100, None, None, "Sell", -1),
        ("BusinessReject", None, None, None, Decimal("1.01"), None, "Other", None),
        ("Execution", "F", None, 200, Decimal("0.50"), Decimal("100.00"), "Sell", -1),
        ("Other", "ZZ", None, None, None, None, "Other", None),
    ]


def test_long_text_is_cut(spark):
    message = "|35=D|55=" + "A" * 40 + "|58=" + "x" * 600 + "|"
    row = _decode(spark, [message])[0]
    assert len(row.Symbol) == 32
    assert len(row.fixlog_message) == 512


def test_notional_overflow_is_null(spark):
    row = _decode(spark, ["|35=D|55=A|38=2000000000|44=9999999999999999.99|54=1|"])[0]
    assert row.Quantity == 2000000000
    assert row.Price == Decimal("9999999999999999.99")
    assert row.Notional is None


def test_envelope_binding(spark):
    # Made-up shipped records covering both field-name sets and bad JSON.
    data = [
        (1, '{"fixlog_timestamp":"2024-01-01T00:00:00.000","fixlog_session":"1@h",'
            '"fixlog_message":"|35=D|"}'),
        (2, '{"timestamp":"2024-01-01T00:00:00.000","session":"2@h","rawFix":"|35=8|"}'),
        (3, '{"fixlog_timestamp":"x","session":"ignored","extra":1}'),
        (4, '{"other":"y"}'),
        (5, '{"fixlog_timestamp":"2024-01-01T00:00:00.0'),
        (6, ""),
        (7, '"just text"'),
        (8, '{"fixlog_session":null,"fixlog_message":"m","fixlog_timestamp":"20240101-00:00:00.000"}'),
    ]
    df = spark.createDataFrame(data, "sequence_number long, data string")
    out = {r.sequence_number: r for r in bind_envelopes(df)
           .withColumn("reason", quarantine_reason()).collect()}
    assert (out[1].name_set, out[1].fixlog_session, out[1].reason) == ("fixlog", "1@h", None)
    assert (out[2].name_set, out[2].fixlog_message, out[2].reason) == ("legacy", "|35=8|", None)
    assert (out[3].name_set, out[3].fixlog_session, out[3].reason) == ("fixlog", None,
                                                                      "null_message")
    assert (out[4].name_set, out[4].reason) == ("none", "no_envelope")
    assert [out[i].is_object for i in (5, 6, 7)] == [False, False, False]
    assert [out[i].reason for i in (5, 6, 7)] == ["not_json"] * 3
    assert out[8].reason == "null_session"


def test_log_time_is_exact(spark):
    df = spark.createDataFrame([("2024-03-04T13:26:24.749",), ("2024-03-04T13:26:24.74",),
                                ("2024-02-30T13:26:24.749",), ("20240304-13:26:24.749",),
                                ("2024-03-04T13:26:60.000",), (None,)], "s string")
    got = [r.t for r in df.select(parse_log_time("s").alias("t")).collect()]
    assert got[0] is not None and got[0].microsecond == 749000
    assert got[1:] == [None] * 5
    assert df.select(parse_log_time("s").alias("t")).schema["t"].dataType.simpleString() == \
        "timestamp_ntz"
