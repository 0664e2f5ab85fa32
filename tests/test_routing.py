"""Routing rules, sender normalization, attachment naming and the routed ingest."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators import mail

RULES = [
    (1, "A", [" Ops@One.example", "ops@one.example"], None, "cash;margin call", None, ["a.xlsx"]),
    (2, "B", ["desk@one.example"], [], "cash|collat", None, None),
]
RULE_SCHEMA = ("rule_order int, counterparty string, emails array<string>, domains array<string>, subject string, "
               "subject_list array<string>, filenames array<string>")
MSG_SCHEMA = ("export_id long, page_no int, mailbox string, message_id string, subject string, sender string, "
              "received_at timestamp, has_attachments boolean")
ATT_SCHEMA = ("mailbox string, message_id string, attachment_id string, odata_type string, name string, "
              "content_type string, content_bytes string, source_url string, content_location string, "
              "item_json string, size long")

# Made-up senders and subjects for the test.
CASES = [
    ("m1", "Ops <OPS@one.example>", "Margin   Call", [], "A", 100),
    ("m2", "desk@one.example", "cash report", [], "A", 80),
    ("m3", "desk@one.example", "cashflow", [], "B", 100),
    ("m4", "ops@one.example", "cash", ["A.XLSX"], "A", 100),
    ("m5", "ops@one.example", "cash", ["b.pdf"], "B", 80),
    ("m6", "ops@eu.one.example", "cash", [], "UNMATCHED", -1),
    ("m7", "ops@one.example", "hello", [], "UNMATCHED", -1),
]


def _inputs(spark):
    ts = dt.datetime(2024, 1, 2, 9, 0)
    msgs = spark.createDataFrame(
        [(1, 1, "box", mid, subj, sender, ts, True) for mid, sender, subj, _, _, _ in CASES], MSG_SCHEMA
    )
    atts = spark.createDataFrame(
        [("box", mid, f"{mid}-{i}", "#microsoft.graph.fileAttachment", n, None, None, None, None, None, 1)
         for mid, _, _, names, _, _ in CASES for i, n in enumerate(names)],
        ATT_SCHEMA,
    )
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    return msgs, atts, rules


def test_rule_order_beats_score(spark):
    msgs, atts, rules = _inputs(spark)
    got = {r["message_id"]: (r["counterparty"], r["score"]) for r in mail.route(msgs, atts, rules).collect()}
    assert got == {mid: (cp, sc) for mid, _, _, _, cp, sc in CASES}


def test_many_rules_give_the_same_result(spark):
    msgs, atts, rules = _inputs(spark)
    others = spark.range(3000).selectExpr(
        "cast(id - 5000 as int)", "concat('X', id)", "array(concat('ops@other', id, '.example'))", "array()", "'cash'", "null", "null")
    got = {r["message_id"]: (r["counterparty"], r["score"]) for r in mail.route(msgs, atts, others.union(rules).toDF(*rules.columns)).collect()}
    assert got == {mid: (cp, sc) for mid, _, _, _, cp, sc in CASES}


def test_rules_normalized(spark):
    _, _, rules = _inputs(spark)
    got = {r["counterparty"]: r for r in mail.normalize_rules(rules).collect()}
    assert got["A"]["emails"] == ["ops@one.example"]
    assert got["A"]["domains"] == ["one.example"]
    assert got["A"]["subject_pattern"] == r"\bcash\b|\bmargin\ call\b"
    assert got["B"]["subject_pattern"] == "cash|collat"
    assert got["B"]["filenames"] == []
    assert all(r["valid"] for r in got.values())


def test_invalid_and_empty_patterns_match_nothing(spark):
    rules = spark.createDataFrame(
        [(1, "X", ["a@b.example"], None, "(unclosed", None, None), (2, "Y", ["a@b.example"], None, " ; ", None, None)],
        RULE_SCHEMA,
    )
    got = {r["counterparty"]: r["valid"] for r in mail.normalize_rules(rules).collect()}
    assert got == {"X": False, "Y": False}
    msgs = spark.createDataFrame([(1, 1, "box", "m", "(unclosed", "a@b.example", None, True)], MSG_SCHEMA)
    atts = spark.createDataFrame([], ATT_SCHEMA)
    assert mail.route(msgs, atts, rules).first()["counterparty"] == "UNMATCHED"


def test_sender_normalization(spark):
    msgs = spark.createDataFrame(
        [(1, 1, "box", "m1", "  Re:   Cash  report ", "Desk Team <DESK@One.Example>", None, True),
         (1, 1, "box", "m2", None, None, None, True)],
        MSG_SCHEMA,
    )
    got = {r["message_id"]: r for r in mail.normalize_senders(msgs).collect()}
    assert (got["m1"]["sender_email"], got["m1"]["sender_domain"]) == ("desk@one.example", "one.example")
    assert got["m1"]["subject_norm"] == "Re: Cash report"
    assert (got["m2"]["sender_email"], got["m2"]["sender_domain"], got["m2"]["subject_norm"]) == ("", "", "")


def test_attachment_flag_variants(spark):
    df = spark.createDataFrame([("a", "true"), ("b", " YES "), ("c", "t"), ("d", None), ("e", "1")], "id string, flag string")
    assert sorted(r["id"] for r in mail.filter_has_attachments(df, "flag").collect()) == ["a", "b", "e"]
    assert mail.filter_has_attachments(df, "missing").count() == 0


def test_attachment_kinds_and_names(spark):
    # Made-up attachment records, one of each kind plus a bad payload.
    rows = [
        ("box", "m", "1", "#microsoft.graph.FileAttachment", "", "text/plain", "YWJj\nZA==", None, None, None, 3),
        ("box", "m", "2", "#microsoft.graph.itemAttachment", None, None, None, None, None, '{"a": 1}', 1),
        ("box", "m", "3", "#microsoft.graph.referenceAttachment", "x", None, None, None, "loc://x", None, 1),
        ("box", "m", "4", "#microsoft.graph.calendarAttachment", "y", None, None, None, None, None, 1),
        ("box", "m", "5", "#microsoft.graph.fileAttachment", None, None, "!!!", None, None, None, 1),
        ("box", "m", "5", "#microsoft.graph.fileAttachment", None, None, "!!!", None, None, None, 1),
        ("box", "m", "6", "#microsoft.graph.fileAttachment", "f.bin", None, "YWJ", None, None, None, 1),
    ]
    got = {r["attachment_id"]: r for r in mail.extract_attachments(spark.createDataFrame(rows, ATT_SCHEMA)).collect()}
    assert len(got) == 6
    assert (got["1"]["attachment_kind"], got["1"]["filename"], bytes(got["1"]["content"])) == ("file", "text/plain", b"abcd")
    assert (got["6"]["filename"], got["6"]["content"]) == ("f.bin", None)
    assert (got["2"]["filename"], bytes(got["2"]["content"])) == ("embedded-2.json", b'{"a": 1}')
    assert (got["3"]["filename"], bytes(got["3"]["content"])) == ("reference-3.txt", b"loc://x")
    assert (got["4"]["attachment_kind"], got["4"]["filename"], got["4"]["content"]) == ("unknown", "unknown-4.json", None)
    assert (got["5"]["filename"], got["5"]["content"]) == ("attachment-5", None)


def test_day_filter_half_open_utc(spark):
    rows = [(1, 1, "box", f"m{i}", "s", "a@b.example", ts, True) for i, ts in enumerate([
        dt.datetime(2024, 1, 5, 0, 0), dt.datetime(2024, 1, 5, 23, 59, 59), dt.datetime(2024, 1, 6, 0, 0), None])]
    msgs = spark.createDataFrame(rows, MSG_SCHEMA)
    got = [r["message_id"] for r in mail.filter_days(msgs, ["2024/01/05"]).collect()]
    assert got == ["m0", "m1"]
