"""History set operations, storage, calendars and workbook files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.functions import dates as D
from ledgerloom.operators import history
from ledgerloom.schemas import CASH_LEDGER, ledger_columns
from ledgerloom.sources import workbooks

COLS = ledger_columns("cash")
WITH_CODE = StructType([*CASH_LEDGER.fields, StructField("fund_code", StringType())])


def _row(fund, amount, account="A1", currency="EUR"):
    return (fund, account, dt.date(2024, 1, 2), "Bank", currency, "Held", amount, 1.0, amount)


def _df(spark, rows):
    return spark.createDataFrame(rows, CASH_LEDGER)


def test_new_rows_keep_batch_repeats(spark):
    r1, r2 = _row("F", 1.0), _row("F", 2.0, account=None)
    out = history.new_rows(_df(spark, [r1, r1, r2, r2]), _df(spark, [r1]), COLS)
    assert sorted(out.select("amount_ccy").rdd.map(lambda r: r[0]).collect()) == [2.0, 2.0]


def test_merge_keeps_distinct_rows_and_nan(spark):
    r1, r2 = _row("F", 1.0), _row("F", float("nan"), currency=None)
    merged = history.merge(_df(spark, [r1]), _df(spark, [r1, r2, r2]), COLS)
    assert merged.count() == 2
    again = history.merge(merged, _df(spark, [r1, r2]), COLS)
    assert again.count() == 2


def test_append_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    batch = _df(spark, [_row("F", 1.0), _row("F", 1.0), _row("F", None, account=None)]).withColumn("fund_code", F.lit("HV"))
    first = history.append_new(spark, batch, path, "cash", 1)
    assert first.count() == 2
    second = history.append_new(spark, batch, path, "cash", 2)
    assert second.count() == 2
    assert history.read_history(spark, path, "cash", "HV").count() == 2
    assert history.read_history(spark, path, "cash", "WR").count() == 0


def test_missing_history_is_empty_and_unreadable_raises(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert history.read_history(spark, os.path.join(base, "none"), "cash").count() == 0
    bad = os.path.join(base, "bad")
    os.makedirs(bad)
    # Made-up corrupt file standing in for a damaged history part.
    with open(os.path.join(bad, "part-0.parquet"), "wb") as f:
        f.write(b"not parquet")
    with pytest.raises(Exception):
        history.read_history(spark, bad, "cash").count()


def test_slice_bounds(spark):
    rows = [(_row("F", 1.0)[:2] + (dt.date(2024, 1, d),) + _row("F", 1.0)[3:]) for d in (1, 2, 3)]
    rows.append(("F", "A", None, "Bank", "EUR", "Held", 1.0, 1.0, 1.0))
    df = _df(spark, rows)
    assert history.slice_history(df, "2024-01-02", None, today=dt.date(2024, 1, 3)).count() == 2
    assert history.slice_history(df, "2024-01-03", "2024-01-01", today=dt.date(2024, 1, 3)).count() == 0


def test_calendar_drops_weekends(spark):
    ranges = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), dt.date(2024, 1, 8), "Day"), (2, dt.date(2024, 5, 1), dt.date(2024, 7, 1), "Month"),
         (3, dt.date(2024, 1, 8), dt.date(2024, 1, 5), "Day"), (4, dt.date(2024, 1, 31), dt.date(2024, 4, 1), "month")],
        "range_id long, start date, end date, frequency string",
    )
    got = {}
    for r in D.expand_calendar(ranges).collect():
        got.setdefault(r["range_id"], []).append(r["date"])
    assert got[1] == [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    assert got[2] == [dt.date(2024, 5, 1), dt.date(2024, 7, 1)]
    assert 3 not in got
    assert got[4] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_chunks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 1, 1))], "s date, e date")
    w = df.select(F.explode(D.chunk_windows(F.col("s"), F.col("e"), 7)).alias("w")).select("w.*").collect()
    assert [(r[0].date(), r[1]) for r in w] == [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 7, 23, 59, 59, 999000)),
        (dt.date(2024, 1, 8), dt.datetime(2024, 1, 10, 23, 59, 59, 999000)),
    ]


def test_workbook_round_trip(spark):
    df = _df(spark, [_row("F", float(i)) for i in range(5)]).withColumn("fund_code", F.lit("HV"))
    out = workbooks.export_groups(df, ["fund_code"], COLS, max_rows=2).orderBy("part").collect()
    assert [(r["part"], r["rows"]) for r in out] == [(0, 2), (1, 2), (2, 1)]
    files = spark.createDataFrame([(i, bytes(r["content"])) for i, r in enumerate(out)] + [(9, b"junk")],
                                  "file_id long, content binary")
    cells = workbooks.scan_workbooks(files).collect()
    first = sorted((r["row_no"], r["cells"]) for r in cells if r["file_id"] == 0)
    assert first[0] == (0, COLS)
    amounts = sorted(float(r["cells"][6]) for r in cells if r["file_id"] != 9 and r["row_no"] > 0)
    assert amounts == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert [r["error"] is not None for r in cells if r["file_id"] == 9] == [True]


def test_one_large_fund_is_exported_in_order(spark):
    days = [dt.date(2024, 1, 1 + i % 3) for i in range(9000)]
    df = spark.createDataFrame([("HV", d, float(i), None if i % 2 else "a<b") for i, d in enumerate(days)] + [("WR", None, 1.0, "x")],
                               "fund_code string, date date, amount double, note string")
    out = workbooks.export_groups(df, ["fund_code"], ["date", "amount", "note"], max_rows=4000).orderBy("group_key", "part").collect()
    assert [(r["name"], r["rows"]) for r in out] == [("HV_000.xlsx", 4000), ("HV_001.xlsx", 4000), ("HV_002.xlsx", 1000), ("WR_000.xlsx", 1)]
    rows = [cells for r in out[:3] for _, n, cells in workbooks.decode_first_sheet(bytes(r["content"])) if n]
    assert [c[0] for c in rows] == sorted(map(str, days))
    assert sorted((float(c[1]), c[2]) for c in rows if c[2]) == [(float(i), "a<b") for i in range(0, 9000, 2)]


def test_damaged_sheet_gives_one_error_and_no_rows(spark):
    # Made-up workbook whose sheet breaks off after many rows.
    writer = workbooks.WorkbookWriter("S", ["a"])
    writer.write([[float(i)] for i in range(10_000)])
    writer.sheet.write(b"<row")
    files = spark.createDataFrame([(1, writer.finish())], "file_id long, content binary")
    assert [(r["row_no"], r["error"] is not None) for r in workbooks.scan_workbooks(files).collect()] == [(-1, True)]


def test_workbooks_read_by_one_task_are_decoded_by_many(spark):
    writer = workbooks.WorkbookWriter("S", ["a", "b"])
    writer.write([[1.0, None], [None, "x"]])
    book = writer.finish()
    files = spark.createDataFrame([(i, book) for i in range(40)], "file_id long, content binary").coalesce(1)
    rows = workbooks.scan_workbooks(files).select("*", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in rows}) > 4
    assert sorted((r["file_id"], r["row_no"], r["cells"]) for r in rows) == [
        (i, n, c) for i in range(40) for n, c in enumerate([["a", "b"], ["1.0", None], [None, "x"]])]


def test_distinct_rows_ranked_codes_match_plain_minimum(spark):
    # Codes HV and AB share the fund name F; G has codes WR and ZZ; null rows are odd on purpose.
    rows = [
        (*_row("F", 1.0), "HV"), (*_row("F", 1.0), "AB"), (*_row("F", 1.0), "HV"),
        (*_row("F", 2.0), "HV"), (*_row("G", 3.0), "ZZ"), (*_row("G", 3.0), "WR"),
        (*_row(None, None, account=None), "HV"), (*_row(None, None, account=None), "AB"),
    ]
    batch = spark.createDataFrame(rows, WITH_CODE)
    codes = spark.createDataFrame([("HV",), ("AB",), ("WR",), ("AB",), ("ZZ",)], "fund_code string")
    ranked = history.distinct_ledger_rows(batch, COLS, codes)
    plain = history.distinct_ledger_rows(batch, COLS)
    assert sorted(map(tuple, ranked.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert ranked.count() == 4
    assert ranked.where(F.col("amount_ccy") == 1.0).select("fund_code").collect()[0][0] == "AB"


def test_distinct_rows_keep_unlisted_codes_apart(spark):
    rows = [(*_row("G", 3.0), "ZZ"), (*_row("G", 3.0), "WR"), (*_row("G", 3.0), "ZZ")]
    batch = spark.createDataFrame(rows, WITH_CODE)
    codes = spark.createDataFrame([("WR",)], "fund_code string")
    out = history.distinct_ledger_rows(batch, COLS, codes)
    assert sorted(r[0] for r in out.select("fund_code").collect()) == ["WR", "ZZ"]


def test_append_into_existing_history_adds_only_new_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    codes = spark.createDataFrame([("HV",)], "fund_code string")
    first = _df(spark, [_row("F", 1.0)]).withColumn("fund_code", F.lit("HV"))
    history.append_new(spark, first, path, "cash", 1, codes)
    both = _df(spark, [_row("F", 1.0), _row("F", 2.0)]).withColumn("fund_code", F.lit("HV"))
    out = history.append_new(spark, both, path, "cash", 2, codes)
    assert sorted(r[0] for r in out.select("amount_ccy").collect()) == [1.0, 2.0]
    seqs = history.read_history(spark, path, "cash").groupBy("batch_seq").count().collect()
    assert sorted((r[0], r[1]) for r in seqs) == [(1, 1), (2, 1)]


def test_one_task_writes_the_months_of_a_fund(spark, tmp_path):
    rows = spark.range(4800).selectExpr(
        "concat('Fund ', id % 20) AS fund", "'A1' AS account", "add_months(DATE'2023-01-02', int(id % 240 / 20)) AS date", "'Bank' AS bank",
        "'EUR' AS currency", "'Held' AS type", "double(id) AS amount_ccy", "1D AS fx_rate", "double(id) AS amount_eur",
        "concat('F', id % 20) AS fund_code")
    history.write_history(rows, str(tmp_path / "h"), "cash", 1)
    files = {(f.parent.parent.name, f.parent.name, f.name[:10]) for f in (tmp_path / "h").rglob("*.parquet")}
    assert len(files) == 240 and len({task for _, _, task in files}) > 1
    assert len({(fund, task) for fund, _, task in files}) == 20
    assert history.read_history(spark, str(tmp_path / "h"), "cash").distinct().count() == 4800


def test_a_stored_month_is_one_file(spark, tmp_path):
    rows = _df(spark, [_row("F", 1.0)]).withColumn("fund_code", F.lit("HV"))
    history.write_history(rows, str(tmp_path / "h"), "cash", 1)
    month, = (tmp_path / "h" / "fund_code=HV").iterdir()
    assert [f.suffix for f in month.iterdir()] == [".parquet"]
    assert history.read_history(spark, str(tmp_path / "h"), "cash").count() == 1
