"""Replaced histories, runs for one fund, mailed workbooks and comparisons of ledgers.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import history
from ledgerloom.operators import reports as rep
from ledgerloom.plans import ledger, mailbox, steps
from ledgerloom.schemas import CASH_LEDGER, COLLATERAL_LEDGER

NAN = float("nan")


def cash(fund, day, amount, bank="B"):
    return (fund, "A", day, bank, "EUR", "Held", amount, 1.0, amount)


def test_replacing_a_fund_drops_its_old_months_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    jan, feb = dt.date(2024, 1, 2), dt.date(2024, 2, 1)
    write = lambda rows, code, seq: history.replace_history(
        spark.createDataFrame(rows, CASH_LEDGER).withColumn("fund_code", F.lit(code)), path, "cash", seq)
    write([cash("F", jan, 1.0), cash("F", feb, 2.0)], "F1", 1)
    write([cash("G", jan, 3.0)], "G1", 2)
    write([cash("F", feb, 4.0)], "F1", 3)
    kept = lambda: sorted(r["amount_ccy"] for r in history.read_history(spark, path, "cash").collect())
    assert kept() == [3.0, 4.0]
    again = spark.createDataFrame([cash("F", jan, 1.0), cash("F", feb, 4.0)], CASH_LEDGER).withColumn("fund_code", F.lit("F1"))
    history.append_new(spark, again, path, "cash", 4)
    assert kept() == [1.0, 3.0, 4.0]


def test_run_of_one_fund_stores_its_rows_and_status(spark, data_dir):
    root, path = os.path.join(data_dir, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    rows = ledger.daily_ledger(spark, root, "cash", history_path=path, funds=["HV"])
    assert rows.count() > 0 and rows.select("fund").distinct().count() == 1
    status = ledger.stored_status(spark, path)
    assert [r[0] for r in status.select("fund_code").distinct().collect()] == ["HV"]
    assert status.filter("status = 'ok'").count() > 0


def test_one_bank_reads_only_its_tables(spark, data_dir):
    plan = steps.cash_saxo(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "csv_bodies" in plan and "sheet_rows" not in plan


def test_mailed_workbooks_give_ledger_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = mailbox.mailbox_cash_ledger(spark, root)
    assert rows.count() > 0 and rows.filter("fund is null or date is null").count() == 0
    cells = steps.workbook_scan(spark, root)
    books = spark.read.parquet(f"{root}/mailed_workbooks.parquet")
    assert cells.select("file_id").distinct().count() == books.count()
    assert cells.filter("sheet_name = 'Notes'").count() == 0


def test_weeks_need_both_kinds(spark):
    monday, sunday, next_monday = dt.date(2024, 1, 1), dt.date(2024, 1, 7), dt.date(2024, 1, 8)
    old = spark.createDataFrame([cash("F", monday, 1.0), cash("F", monday, 1.0), cash("F", next_monday, 2.0), cash("X", monday, 3.0)], CASH_LEDGER)
    collateral = spark.createDataFrame([(f, "A", sunday, "B", "EUR", 1.0, NAN, 1.0, 1.0, 1.0) for f in "FX"], COLLATERAL_LEDGER)
    got = rep.covered_weeks(old, collateral, spark.createDataFrame([("F",), ("F",)], "fund string")).collect()
    assert sorted((r["week_start"], r["kind"], r["fund"]) for r in got) == [(monday, "cash", "F")] * 2 + [(monday, "collateral", "F")]


def test_reconciliation_counts_rows_once_and_skips_nan(spark):
    day = dt.date(2024, 1, 2)
    old = spark.createDataFrame([cash("F", day, 5.0), cash("F", day, 5.0), cash("F", day, NAN), cash("G", day, None)], CASH_LEDGER)
    new = spark.createDataFrame([cash("F", day, 7.0), cash("H", day, 1.0)], CASH_LEDGER)
    got = {r["fund"]: tuple(r)[3:] for r in rep.reconcile(old, new).collect()}
    assert got == {"F": (2, 1, 5.0, 7.0, 2.0), "G": (1, 0, None, None, None), "H": (0, 1, None, 1.0, 1.0)}


def test_only_marked_amounts_are_converted(spark):
    day = dt.date(2024, 1, 2)
    rows = spark.createDataFrame(
        [(day, "F", "S", "USD", 1250.0, True, {"USD": 1.25}), (day, "F", "S", "XXX", 5.0, True, {"USD": 1.25}), (day, "F", "G", "USD", 10.0, False, None)],
        "date date, fund string, bank string, currency string, total double, in_currency boolean, rates map<string,double>")
    got = {(r["bank"], r["currency"]): (r["total"], r["rows"], r["missing_eur"]) for r in rep.collateral_by_currency(rows, ["total"]).collect()}
    assert got == {("S", "USD"): (1000.0, 1, 0), ("S", "XXX"): (None, 1, 1), ("G", "USD"): (10.0, 1, 0)}
