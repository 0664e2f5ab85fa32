"""Collateral layouts: the sign cases of every bank, and rejected statements."""

from __future__ import annotations

import datetime as dt

from ledgerloom.functions import fx
from ledgerloom.operators import banks
from ledgerloom.operators import rows as R

DAY = dt.date(2024, 1, 2)
ST_SCHEMA = ("date date, fund_code string, bank_code string, kind string, file_id long, fund string, "
             "account string, entity string, table_page int")
GRID_SCHEMA = "file_id long, sheet_name string, page_no int, table_no int, row_no long, cells array<string>, error string"
MEASURES = ["total", "im", "vm", "requirement", "net_excess"]


def _rates(spark):
    rows = [(DAY, c, r) for c, r in [("EUR", 1.0), ("USD", 1.25), ("CHF", 0.5), ("GBP", 0.8)]]
    return fx.rate_maps(spark.createDataFrame(rows, "rate_date date, currency string, rate double"))


def _st(spark, bank, file_ids, table_page=None):
    return spark.createDataFrame(
        [(DAY, "HV", bank, "collateral", f, "Alpha Fund", "ACC1", "Bank Entity", table_page) for f in file_ids], ST_SCHEMA
    )


def _grid(spark, rows):
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _errors(spark, grid):
    return banks.decode_errors(grid)


def _measures(df):
    return sorted(tuple(r[m] for m in MEASURES) for r in df.collect())


def test_ms_table_keeps_signs(spark):
    grid = _grid(spark, [
        (1, None, 1, 0, 0, ["", "Account"], None),
        (1, None, 1, 0, 1, ["Customer Balances", "1,000.00"], None),
        (1, None, 1, 0, 2, ["Upfront Amount Rec / (Pay)", "(200.00)"], None),
        (1, None, 1, 0, 3, ["Net MTM", "-"], None),
        (1, None, 1, 1, 0, ["Customer Balances Net MTM", "5"], None),
        (2, None, 2, 0, 0, ["Customer Balances", "9"], None),
    ])
    out = banks.collateral_ms(_st(spark, "MS", [1, 2], table_page=1), grid, _errors(spark, grid))
    assert _measures(out.rows) == [(1000.0, -200.0, None, -200.0, 800.0)]
    assert [r["file_id"] for r in out.rows.collect()] == [1]
    assert [(r["fund_code"], r["reason"]) for r in out.checks.collect()] == [("HV", "no_table")]
    assert out.rows.first()["currency"] == "EUR"


def test_gs_text_converts_and_negates(spark):
    # Made-up statement text with border lines and blank lines.
    text = ("┌──────┐\r\nReference ccy: USD\r\nTotal Collateral\r\n1,000\r\n\r\nCP Initial Margin: 250\r\n"
            "Total Requirement 999\r\nExposure (VM)  (125)\r\n└──────┘")
    missing = "Reference ccy: USD\nTotal Collateral 1000\nExposure (VM) 5"
    pages = spark.createDataFrame([(1, 1, text), (1, 2, "disclaimer"), (2, 1, missing)],
                                  "file_id long, page_no int, text string")
    out = banks.collateral_gs(_st(spark, "GS", [1, 2]), pages, _rates(spark))
    assert _measures(out.rows) == [(800.0, -200.0, 100.0, -100.0, 700.0)]
    assert out.rows.first()["currency"] == "USD"
    assert [r["reason"] for r in out.checks.collect()] == ["null_operand"]


def test_saxo_uses_account_currency(spark):
    body = "Account;AccountCurrency;Balance;TotalEquity;ValueDateCashBalance;AccountFunding\r\nX1;USD;5;1000;900;0\r\n"
    csv = R.scan_csv_bodies(spark.createDataFrame([(1, body, "utf-8")], "file_id long, body string, encoding string"))
    out = banks.collateral_saxo(_st(spark, "SAXO", [1]), csv)
    assert _measures(out.rows) == [(1000.0, 0.0, -100.0, -100.0, 900.0)]
    assert (out.rows.first()["account"], out.rows.first()["currency"]) == ("X1", "USD")


def test_ubs_marker_row(spark):
    grid = _grid(spark, [
        (1, "Collateral 20240102", None, 0, 0, ["Collateral Summary", None, None, None, None, None, None, None, None, None], None),
        (1, "Collateral 20240102", None, 0, 1, ["Netted", None, "EUR", "50", None, "200", "250", "1000", "0", "-700"], None),
        (1, "Collateral 20240102", None, 0, 2, ["Netted again", None, "EUR", "1", None, "1", "1", "1", "1", "1"], None),
        (2, "Collateral 20240102", None, 0, 0, ["No marker", "1"], None),
        (3, "Collateral 20240102", None, 0, 0, ["Netted", "SEK", "1", "1", "1", "1", "1", "1"], None),
    ])
    out = banks.collateral_ubs(_st(spark, "UBS", [1, 2, 3]), grid, _rates(spark), _errors(spark, grid))
    assert _measures(out.rows) == [(1000.0, -200.0, -50.0, -250.0, 700.0)]
    assert sorted(r["reason"] for r in out.checks.collect()) == ["no_marker", "null_operand"]


def test_edb_sums_per_description(spark):
    header = ["TYPE", "DESCRIPTION", "ACCOUNT", "CURRENCY", "AMOUNT"]
    rows = [
        ["CURRENT", "COLLATERAL BALANCE", "A-1", "EUR", "500"],
        ["CURRENT", "COLLATERAL BALANCE", "A-2", "USD", "625"],
        ["COLLATERAL", "INITIAL MARGIN", "A-3", "CHF", "100"],
        ["CURRENT", "VARIATION MARGIN", "A-4", "EUR", "7"],
        ["FEES", "INITIAL MARGIN", "A-5", "SEK", "1"],
    ]
    grid = [(1, "Sheet1", None, 0, i, cells, None) for i, cells in enumerate([header] + rows)]
    grid += [(2, "Sheet1", None, 0, i, cells, None)
             for i, cells in enumerate([header] + rows + [["CURRENT", "INITIAL MARGIN", "A-9", "SEK", "1"]])]
    grid += [(3, "Sheet1", None, 0, 0, header, None), (3, "Sheet1", None, 0, 1, ["FEES", "X", "A", "EUR", "1"], None)]
    g = _grid(spark, grid)
    out = banks.collateral_edb(_st(spark, "EDB", [1, 2, 3]), g, _rates(spark), _errors(spark, g))
    got = out.rows.collect()
    assert [(r["total"], r["im"], r["vm"], r["requirement"], r["net_excess"], r["account"]) for r in got] == [
        (1000.0, -200.0, 0.0, -200.0, 800.0, "A-1")
    ]
    assert sorted(r["reason"] for r in out.checks.collect()) == ["no_allowed_row", "unconvertible_row"]


def test_negative_zero_written_as_zero(spark):
    df = spark.createDataFrame([(-0.0,)], "im double")
    v = banks.without_negative_zero(df, ["im"]).first()["im"]
    assert v == 0.0 and str(v) == "0.0"


def test_decode_error_fails_statement(spark):
    grid = _grid(spark, [(1, None, None, None, -1, None, "BadZipFile: File is not a zip file")])
    out = banks.collateral_ubs(_st(spark, "UBS", [1]), grid, _rates(spark), _errors(spark, grid))
    assert out.rows.count() == 0
    assert [r["reason"] for r in banks.first_reasons(out.checks).collect()] == ["decode_error"]
