"""Accounting amounts and raw cell typing."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.functions import amounts as A

AMOUNTS = [
    ("2,153,209.39", 2153209.39),
    ("(2,045,725.53)", -2045725.53),
    ("-", None),
    ("—", None),
    ("–", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("n/a", None),
    ("EUR -1,200.50", -1200.5),
    ("(-5)", 5.0),
    ("USD (5.00)", 5.0),
    ("12-", 12.0),
    (".5", 5.0),
    ("1e5", 1.0),
    ("1.234,56", 1.23456),
    (" (1,000.00) ", -1000.0),
]


def _one(spark, col, values, schema="raw string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


@pytest.mark.parametrize("raw,expected", AMOUNTS)
def test_parse_amount(spark, raw, expected):
    got = _one(spark, A.parse_amount("raw"), [raw])[0]
    assert got == expected


def test_dates_in_every_layout(spark):
    got = _one(spark, A.cast_date("raw"), ["5-Nov-2025", "2025-11-05", "05/11/2025", "Nov 5, 2025", "31/02/2025", "-"])
    assert got == [dt.date(2025, 11, 5)] * 4 + [None, None]


def test_integer_boolean_timestamp(spark):
    assert _one(spark, A.cast_integer("raw"), ["(12.9)", "7.99", "-"]) == [-12, 7, None]
    assert _one(spark, A.cast_boolean("raw"), ["T", "no", "-", "Yes", "y"]) == [True, False, None, True, True]
    got = _one(spark, A.cast_timestamp("raw"), ["5-Nov-2025 13:4:5", "2025-11-05", "junk"])
    assert got == [dt.datetime(2025, 11, 5, 13, 4, 5), dt.datetime(2025, 11, 5), None]


def test_strip_matches_unicode_regex_trim(spark):
    from pyspark.sql import functions as F

    odd = ["", " ", "x", " x ", "\tab c\n", "　x ", " \u0085y ", "​x", "\x1cz\x1f", None,
           "  a  b  ", "   "]
    df = spark.createDataFrame([(s,) for s in odd], "s string")
    got = df.select(A.strip(F.col("s")).alias("a"), F.regexp_replace("s", r"(?U)^\s+|\s+$", "").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)
