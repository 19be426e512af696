"""Message profiles and order/reply checks on small made-up messages,
against brute-force Python versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

from tapewatch.operators import lineage, profile

ENVELOPE = ("shard_id string, sequence_number long, fixlog_timestamp string, "
            "fixlog_session string, fixlog_message string")


def _bound(spark, rows):
    return spark.createDataFrame(
        [("s0", i, ts, sess, msg) for i, (ts, sess, msg) in enumerate(rows)], ENVELOPE)


def _frame(body: str) -> str:
    return f"8=FIX4.4|9={len(body)}|{body}10=000|"


def test_framing_rules_in_order(spark):
    # Made-up messages, each broken in one way.
    good = _frame("35=D|34=1|55=A|")
    cases = {
        "ok": good,
        "no_final_pipe": good[:-1],
        "bad_field": good.replace("|55=A|", "|55=|"),
        "bad_version": good.replace("8=FIX4.4", "8=FIX.4.4"),
        "no_length": good.replace("|9=", "|9=x"),
        "no_type": "8=FIX4.4|9=5|34=1|10=000|",
        "bad_length": good.replace("9=15", "9=16"),
        "bad_trailer": good.replace("10=000", "10=00"),
        "unknown_type": _frame("35=AE|34=1|"),
    }
    rows = [("t", "s", m) for m in cases.values()]
    got = {r.sequence_number: r.rule for r in profile.validate_messages(_bound(spark, rows)).collect()}
    expected = {i: name for i, name in enumerate(cases) if name != "ok"}
    assert got == expected


def test_fields_and_tag_frequency(spark):
    messages = ["35=D|55=A|55=B|x|", "|35=8||44=1=2|", "noequals", "", "10=000"]
    bound = _bound(spark, [("t", "s", m) for m in messages])
    fields = sorted((r.sequence_number, r.position, r.tag, r.value)
                    for r in profile.message_fields(bound).collect())
    expected = []
    for i, m in enumerate(messages):
        pieces = m.split("|")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for pos, piece in enumerate(pieces, 1):
            tag, eq, value = piece.partition("=")
            expected.append((i, pos, tag if eq else None, value if eq else piece))
    assert fields == sorted(expected)
    freq = {r.tag: (r.occurrences, r.records, r.repeated)
            for r in profile.tag_frequency(bound).collect()}
    brute = defaultdict(lambda: [0, 0, 0])
    for m in messages:
        tags = Counter(p.split("=", 1)[0] for p in m.split("|") if p and "=" in p)
        for t, n in tags.items():
            brute[t][0] += n
            brute[t][1] += 1
            brute[t][2] += n > 1
    assert freq == {t: tuple(v) for t, v in brute.items()}


def test_sequence_gaps(spark):
    seqs = {"a@h": {"CLIENT": [3, 1, 1, 7, 8, 12], "BROKER": [2, 3]}, "b@h": {"CLIENT": [5]}}
    rows = [("t", s, f"|35=D|34={n}|49={sender}|") for s, by in seqs.items()
            for sender, ns in by.items() for n in ns]
    rows.append(("t", "a@h", "|35=D|34=x|49=CLIENT|"))
    got = sorted(tuple(r) for r in lineage.sequence_gaps(_bound(spark, rows),
                                                        bucket_size=4).collect())
    expected = []
    for s, by in seqs.items():
        for sender, ns in by.items():
            prev = 0
            for n in sorted(set(ns)):
                if n > prev + 1:
                    expected.append((s, sender, prev + 1, n - 1))
                prev = n
    assert got == sorted(expected)


def test_order_reply_pairing(spark):
    rows = [
        ("2024-01-01T00:00:00.001", "s1", "|35=D|11=1|38=100|44=100.50|54=1|55=A|"),
        ("2024-01-01T00:00:00.001", "s1", "|35=D|11=1|38=100|44=100.50|54=1|55=A|"),
        ("2024-01-01T00:00:00.007", "s1", "|35=8|41=1|38=100|44=100.5|54=1|55=A|"),
        ("2024-01-01T00:00:01.000", "s1", "|35=D|11=2|38=5|44=1|54=2|55=B|"),
        ("2024-01-01T00:00:02.000", "s1", "|35=j|41=9|38=5|44=1|54=2|"),
        ("2024-01-01T00:00:01.500", "s1", "|35=8|41=9|"),
        ("2024-01-01T00:00:01.500", "s2", "|35=8|41=2|"),
    ]
    bound = _bound(spark, rows)
    unanswered = sorted(tuple(r) for r in lineage.unanswered_orders(bound).collect())
    assert unanswered == [("s1", "2", "2024-01-01T00:00:01.000", 1)]
    orphans = sorted(tuple(r) for r in lineage.orphan_replies(bound).collect())
    assert orphans == [("s1", "9", "8", 2), ("s2", "2", "8", 1)]
    mismatch = sorted(tuple(r) for r in lineage.fill_mismatch(bound).collect())
    assert mismatch == [("s1", "1", "8", "44", "100.50", "100.5")]


def test_reject_share(spark):
    rows = [("t", "s", f"|35=D|11={i}|") for i in range(4)]
    rows += [("t", "s", "|35=8|41=0|"), ("t", "s", "|35=8|41=0|"), ("t", "s", "|35=j|41=1|"),
             ("t", "s", "|35=j|41=2|"), ("t", "q", "|35=0|")]
    got = [tuple(r) for r in lineage.reject_rate_by_session(_bound(spark, rows)).collect()]
    assert got == [("s", 4, 1, 2, 2 / 3)]
