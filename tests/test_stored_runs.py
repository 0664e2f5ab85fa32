"""Runs that are stored: file choices from day to day, one fund's ledgers, and what restated files and rates change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import discovery
from ledgerloom.operators.store import Store
from ledgerloom.plans import runs
from ledgerloom.schemas import INPUT_SCHEMAS, ledger_columns
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import Tables

DAY, NEXT = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def quotes() -> list[dict]:
    """All pairs at 2 units a EUR, but for the dollar: 1.25, then 1."""
    return [{"quote_date": d, "ticker": f"EUR{c}=X", "close": usd if c == "USD" else 2.0}
            for d, usd in ((DAY, 1.25), (NEXT, 1.0)) for c in ("USD", "CHF", "GBP", "JPY", "AUD")]


def sheet(file_id: int, *rows: list) -> list[dict]:
    header = ["account", "ccy", "quantity"]
    return [{"file_id": file_id, "sheet_name": "Sheet1", "table_no": 0, "row_no": i, "cells": cells} for i, cells in enumerate([header, *rows])]


@pytest.fixture(scope="module")
def tables(spark):
    """Two funds with an account at MS.  The first one's statement of the first day came three times, with other names or amounts."""
    file = lambda i, name, day: {"file_id": i, "bank_code": "MS", "filename": name, "mailbox": "m", "message_id": str(i),
                                 "attachment_id": str(i), "received_at": at(day), "size_bytes": 1}
    account = lambda code, name, number: {"bank_code": "MS", "fund_code": code, "fund_name": name, "account": number, "entity": "MS Bank"}
    old = lambda fund, amount: {"fund": fund, "acc_number": "0011", "date": DAY, "bank": "MS Bank", "currency": "USD", "type": "Held",
                                "amount_in_ccy": amount, "amount_in_eur": float("nan")}
    rows = {
        "bank_accounts": [account("A", "Alpha Fund", "0011"), account("B", "Beta Fund", "00112")],
        "statement_files": [file(1, "CashActivity_0011_20240102_x.xlsx", 4), file(2, "CashActivity_0011_20240102_a.xlsx", 5),
                            file(3, "CashActivity_0011_20240102_x.xlsx", 6), file(4, "CashActivity_00112_20240103.xlsx", 4),
                            file(5, "CashActivity_00112_20240103.xlsx", 5), file(6, "Invoice_0011_20240102.xlsx", 4)],
        "sheet_rows": [*sheet(1, ["0011", "USD", "100"]), *sheet(2, ["0011", "USD", "(40)"]), *sheet(3, ["0011", "USD", "130"], ["0011", "EUR", "-"]),
                       *sheet(4, ["00112", "CHF", "6"]), *sheet(5, ["00112", "CHF", "6"])],
        "file_manifest": [{"date": DAY, "bank_code": "MS", "fund_code": "A", "kind": "cash", "filename": "CashActivity_0011_20240102_x.xlsx", "written_at": at(4)},
                          {"date": NEXT, "bank_code": "ms", "fund_code": "B", "kind": "cash", "filename": "gone.xlsx", "written_at": at(4)}],
        "fx_quotes": quotes(), "page_texts": [], "csv_bodies": [], "legacy_collateral": [], "legacy_cash": [old("Alpha Fund", 7.0), old("Beta Fund", 8.0)],
    }
    return Tables(spark, "unused", **{name: spark.createDataFrame(r, INPUT_SCHEMAS[name]) for name, r in rows.items()})


def test_files_belong_to_the_funds_they_name(spark, tables):
    found = discovery.files_of_funds(tables.statement_files.select("file_id", "bank_code", "filename"), discovery.fund_tokens(tables.bank_accounts))
    assert {(r["file_id"], r["fund_code"]) for r in found.collect()} == {(i, "A") for i in range(1, 7)} | {(4, "B"), (5, "B")}
    names = spark.createDataFrame([(1, "GS", "CASH_NORD_02_Jan_2024.xlsx"), (2, "EDB", "Nord_Value_Fund_20240102.xlsx"), (3, "EDB", "x")], "file_id int, bank_code string, filename string")
    accounts = spark.createDataFrame([(b, c, n, None, None, None) for b in ("GS", "EDB", "MS") for c, n in (("N", " Nord  Value Fund"), ("V", "Value Fund"))],
                                     tables.bank_accounts.schema)
    assert {(r["file_id"], r["fund_code"]) for r in discovery.files_of_funds(names, discovery.fund_tokens(accounts)).collect()} == {(1, "N"), (2, "N"), (2, "V")}


def test_daily_choices_are_kept(spark, tables):
    without = tables.replaced(file_manifest=tables.file_manifest.where("bank_code = 'ms'"))
    once, daily = (Store(spark, new_run_dir(spark, f"choices-{k}")) for k in "ab")
    stored = lambda s: sorted(map(tuple, s.read("manifest", runs.MANIFEST).select(discovery.MANIFEST_COLUMNS).collect()))
    runs.save_daily_choices(once, without, DAY, NEXT)
    for day in ("2024-01-04", "2024-01-05", "2024-01-06", "2024-01-06"):
        runs.save_daily_choices(daily, without, DAY, NEXT, until=day)
    assert stored(once) == stored(daily) == sorted([
        (NEXT, "ms", "B", "cash", "gone.xlsx", at(4)),
        (DAY, "MS", "A", "cash", "CashActivity_0011_20240102_x.xlsx", at(5, 0)),  # the smaller name came a day later
        (NEXT, "MS", "A", "cash", "CashActivity_00112_20240103.xlsx", at(5, 0)),
        (NEXT, "MS", "B", "cash", "CashActivity_00112_20240103.xlsx", at(5, 0))])
    once.write("manifest", tables.file_manifest, 1)  # a run that stopped before its commit
    assert stored(once) == stored(daily)


def test_one_fund_is_brought_up_to_date(spark, tables, monkeypatch):
    store = runs.open_store(spark, tables, new_run_dir(spark, "fund"))
    cash = lambda: sorted(map(repr, store.read("cash", runs.LEDGERS["cash"]).select(ledger_columns("cash")).collect()))
    before, manifest = cash(), store.read("manifest", runs.MANIFEST).count()
    with monkeypatch.context() as stop:
        stop.setattr(Store, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            runs.run_fund(store, tables, "B", DAY, NEXT, NEXT)
    assert cash() == before and store.read("status", ledger_status_schema(spark)).count() == 0
    for _ in range(2):  # the second run adds nothing
        runs.run_fund(store, tables, "A", DAY, NEXT, NEXT)
        new = [r for r in store.read("cash", runs.LEDGERS["cash"]).where("type = 'Held' and amount_eur = amount_eur and not isnan(amount_eur)").collect()]
        # 100 USD at the rate of the next day, and the other account's file, whose name contains the fund's account as well.
        assert sorted((r["fund"], r["date"], r["amount_ccy"], r["fx_rate"], r["amount_eur"]) for r in new) == [
            ("Alpha Fund", DAY, 100.0, 1.0, 100.0), ("Alpha Fund", NEXT, 6.0, 2.0, 3.0)]
        assert len(cash()) == len(before) + 2 and store.read("manifest", runs.MANIFEST).count() == manifest + 1
    status = store.read("status", ledger_status_schema(spark)).where("status = 'ok'").collect()
    assert {(r["fund_code"], r["date"], r["rows"]) for r in status} == {("A", DAY, 1), ("A", NEXT, 1)}


def ledger_status_schema(spark):
    return spark.createDataFrame([], "date date, fund_code string, bank_code string, kind string, file_id long, status string, rows long, reason string").schema


def test_later_copies_change_a_statement(spark, tables, monkeypatch):
    monkeypatch.setattr(runs, "Tables", lambda *_: tables)
    got = runs.restatement_impact(spark, "unused", DAY, NEXT).collect()
    # 100 or 130 USD at 1.25; the other file's copies are identical.
    assert sorted((r["fund_code"], r["date"], r["file_id"], r["latest_file_id"], r["used"], r["latest"], r["difference"]) for r in got) == [
        ("A", DAY, 1, 3, 80.0, 104.0, 24.0), ("A", NEXT, 4, 5, 3.0, 3.0, 0.0), ("B", NEXT, 4, 5, 3.0, 3.0, 0.0)]


def test_changes_split_into_balance_and_rate(spark, tables):
    rows = [("F", "1", d, "X", c, "Held", a, None, None) for d, c, a in (
        (DAY, "usd", 60.0), (DAY, "USD", 40.0), (NEXT, "USD", 150.0), (DAY, None, 5.0), (NEXT, "EUR", 7.0), (NEXT, "SEK", 1.0), (NEXT, "USD", None))]
    got = runs.attribute_changes(spark.createDataFrame(rows, runs.LEDGERS["cash"]), tables).collect()
    assert sorted((r["code"], r["date"], r["balance"], r["prev_date"], r["balance_effect"], r["fx_effect"]) for r in got) == [
        ("EUR", DAY, 5.0, None, None, None), ("EUR", NEXT, 7.0, DAY, 2.0, 0.0),
        ("USD", DAY, 100.0, None, None, None), ("USD", NEXT, 150.0, DAY, 50.0, 20.0)]


def test_changes_read_the_ledger_once(spark, tables):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(amount):
        read.add(1)
        return amount

    rows = spark.createDataFrame([("F", "1", d, "X", "USD", "Held", 1.0, None, None) for d in (DAY, NEXT)], runs.LEDGERS["cash"])
    assert len(runs.attribute_changes(rows.withColumn("amount_ccy", counted.asNondeterministic()("amount_ccy")), tables).collect()) == 2
    assert read.value == 2
