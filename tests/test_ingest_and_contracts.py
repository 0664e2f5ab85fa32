"""Jobs run more than once keep what they stored; casts and calendars follow their rules.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerloom.functions.amounts import as_double
from ledgerloom.functions.dates import expand_calendar
from ledgerloom.operators.mail import compiles
from ledgerloom.operators.reports import content_digests
from ledgerloom.plans import steps
from ledgerloom.sources.tables import Tables


def test_numbers_with_type_suffixes_are_no_numbers(spark):
    rows = spark.createDataFrame([("12d",), ("5F",), ("1.5",), (" -2e3 ",), ("",), (None,), (".5",)], "t string")
    assert [r[0] for r in rows.select(as_double("t")).collect()] == [None, None, 1.5, -2000.0, None, None, 0.5]


def test_clipped_month_end_is_kept(spark):
    span = spark.createDataFrame([(dt.date(2023, 1, 30), dt.date(2023, 2, 28), "month")], "start date, end date, frequency string")
    got = [r["date"] for r in expand_calendar(span).orderBy("date").collect()]
    assert got == [dt.date(2023, 1, 30), dt.date(2023, 2, 28)]


def test_place_of_a_null_cell_counts(spark):
    cells = spark.createDataFrame([(1, "s", None, 0, 0, ["a", None, "5"], None), (2, "s", None, 0, 0, ["a", "5", None], None)],
                                  "file_id long, sheet_name string, page_no int, table_no int, row_no long, cells array<string>, error string")
    none = spark.createDataFrame([], "file_id long, body string, encoding string")
    pages = spark.createDataFrame([], "file_id long, page_no int, text string")
    digests = content_digests(cells, none, pages)
    assert digests.drop("file_id").distinct().count() == 2


def test_only_an_invalid_pattern_fails_to_compile(spark):
    assert compiles(spark, "margin|call") and not compiles(spark, "[a")


def test_schema_takes_columns_of_the_same_name(spark, data_dir):
    assert steps.conform_schema(spark, os.path.join(data_dir, "sf0.01")).filter("total_equity is not null").count() > 0
