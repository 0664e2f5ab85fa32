"""Page lines, labelled values, header promotion, label de-duplication and table choice."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions.text import kept_lines, label_value
from ledgerloom.operators import rows as R

GRID = "file_id long, page_no int, table_no int, row_no long, cells array<string>"


def _value(spark, lines, label):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    return df.select(label_value(F.col("lines"), label).alias("v")).first()["v"]


def test_label_value_rules(spark):
    assert _value(spark, ["total collateral", "1,000"], "Total Collateral") == "1,000"
    assert _value(spark, ["Total Collateral:", "1,000"], "Total Collateral") == ":"
    assert _value(spark, ["Total Collateral Held 5"], "Total Collateral") == "Held 5"
    assert _value(spark, ["CP  Initial   Margin :  250 "], "CP Initial Margin") == "250"
    assert _value(spark, ["Total Collateral"], "Total Collateral") is None
    assert _value(spark, ["Exposure (VM) (125)"], "Exposure (VM)") == "(125)"


def test_lines_drop_borders_and_blanks(spark):
    df = spark.createDataFrame([("┌──┐\r\n  a  \n\n│\rb\r\n══╬══\n",)], "text string")
    assert df.select(kept_lines(F.col("text")).alias("l")).first()["l"] == ["a", "b"]


def test_labels_dedupe(spark):
    rows = [(1, 1, 0, i, [c, "1"]) for i, c in enumerate(["a", " ", "a", None])]
    got = [r["label"] for r in R.dedupe_labels(spark.createDataFrame(rows, GRID)).orderBy("row_no").collect()]
    assert got == ["a", "col", "a_1", "col_1"]


def test_labels_dedupe_across_buckets(spark):
    rows = [(1, 1, 0, i, ["x"]) for i in range(0, 20000, 7)]
    got = R.dedupe_labels(spark.createDataFrame(rows, GRID)).orderBy("row_no").collect()
    assert [r["label"] for r in got[:3]] == ["x", "x_1", "x_2"]
    assert got[-1]["label"] == f"x_{len(rows) - 1}"


def test_best_table(spark):
    big = [(1, 1, 0, i, ["Customer Balances", "Net MTM", "Upfront Amount Rec / (Pay)"]) for i in range(25)]
    t1 = [(1, 1, 1, i, [lbl, "1"]) for i, lbl in enumerate(["Customer Balances", "Net MTM", "x", "y", "z"])]
    t2 = [(1, 1, 2, i, [lbl, "1"]) for i, lbl in enumerate(["Net MTM", "Customer Balances", "x", "y", "z"])]
    best = R.best_tables(spark.createDataFrame(big + t1 + t2, GRID)).collect()
    assert [(r["table_no"], r["score"]) for r in best] == [(1, 2)]


def test_transpose_first_exact_label(spark):
    rows = [
        (1, 1, 0, 0, ["", "A", "B"]),
        (1, 1, 0, 1, ["Net MTM", "1", "2"]),
        (1, 1, 0, 2, ["Net MTM", "9", "9"]),
        (1, 1, 0, 3, ["Customer Balances", "(3)", None]),
        (1, 1, 0, 4, ["net mtm", "7", "7"]),
    ]
    got = sorted((r["col_no"], r["customer_balances"], r["net_mtm"])
                 for r in R.transpose_tables(spark.createDataFrame(rows, GRID)).collect())
    assert got == [(1, -3.0, 1.0), (2, None, 2.0)]


def test_header_promotion_per_layout(spark):
    rows = [(1, i, ["banner", None]) for i in range(9)] + [(1, 9, ["Name ", "Quantity"]), (1, 10, ["x", "5"])]
    rows += [(2, 0, ["Holdings", None]), (2, 1, ["Jan 2, 2024", None]), (2, 2, ["Cusip/ISIN", "Quantity"]),
             (2, 3, ["X1", "7"])]
    df = spark.createDataFrame(rows, "file_id long, row_no long, cells array<string>").withColumn(
        "layout", F.when(F.col("file_id") == 1, "gs_cash").otherwise("ubs_cash"))
    pairs = sorted(tuple(r) for r in R.header_pairs(R.promote_header(df)).collect())
    assert pairs == [(1, 10, "Name", "x"), (1, 10, "Quantity", "5"), (2, 3, "Cusip/ISIN", "X1"), (2, 3, "Quantity", "7")]


def test_csv_binds_by_header_name(spark):
    # Made-up statement bodies: a byte-order mark, another column order, an extra column.
    bodies = [
        (1, "﻿Account;AccountCurrency;Balance;TotalEquity;ValueDateCashBalance;AccountFunding\r\nA;EUR;1;2;3;4\r\n"),
        (2, "AccountCurrency;Account;TotalEquity;Balance;AccountFunding;ValueDateCashBalance;AccountType\nusd;B;20;;40;30;M\n\n"),
    ]
    df = spark.createDataFrame(bodies, "file_id long, body string")
    got = sorted(tuple(r) for r in R.scan_csv_bodies(df).collect())
    assert got == [(1, 0, "A", "EUR", 1.0, 2.0, 3.0, 4.0), (2, 0, "B", "usd", None, 20.0, 30.0, 40.0)]


def test_marker_shifts_on_null(spark):
    rows = [(1, 0, ["Total Netted", "USD", None, "5", "6", "7", "8", "P", "9"])]
    df = spark.createDataFrame(rows, "file_id long, row_no long, cells array<string>")
    r = R.marker_rows(df).first()
    assert (r["currency"], r["mtm_value"], r["client_initial_margin"], r["collateral_pledged"], r["net_excess_deficit"]) == (
        "USD", 5.0, 6.0, "P", 9.0)
