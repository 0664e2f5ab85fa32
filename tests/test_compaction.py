"""Compaction of stored ledgers: fewer files, the same rows, whatever stops it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import store as S
from ledgerloom.plans import runs
from ledgerloom.schemas import LEDGERS
from ledgerloom.session import new_run_dir

NAN = float("nan")


def cash(spark, *rows):
    """Ledger rows of (fund, date, amount)."""
    values = {"account": "1", "bank": None, "currency": "EUR", "type": "Held", "fx_rate": 1.0}
    return spark.createDataFrame([values | {"fund": f, "date": d, "amount_ccy": a, "amount_eur": a} for f, d, a in rows], LEDGERS["cash"])


def amounts(store):
    return sorted(str((r["fund"], r["date"], r["amount_eur"])) for r in store.read("cash", LEDGERS["cash"]).collect())


def run_folders(store):
    return sorted(n for n in os.listdir(f"{store.path}/cash") if n.startswith("run="))


@pytest.fixture
def store(spark):
    """Three runs; the last one repeats rows of the others."""
    store = S.Store(spark, new_run_dir(spark, "test-compaction"))
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    first, second = [("A", jan, 1.0), ("A", jan, 1.0), (None, None, NAN)], [("A", jan, 2.0), ("A", feb, None), ("", feb, 4.0)]
    for rows in (first, second, first + second):
        runs.add_rows(store, "cash", cash(spark, *rows))
    return store


def test_rows_stay_and_files_become_few(spark, store):
    before = amounts(store)
    assert len(before) == 5
    runs.compact_ledgers(store)
    assert amounts(store) == before and len(run_folders(store)) == 1
    months = {(r["kind"], r["fund"], r["month"]): (r["rows"], r["eur"], r["files"]) for r in runs.stored_months(store).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert months == {("cash", "A", jan): (2, 3.0, 1), ("cash", "A", feb): (1, None, 1), ("cash", "", feb): (1, 4.0, 1), ("cash", None, None): (1, None, 1)}
    folders = run_folders(store)
    assert not store.compact("cash", LEDGERS["cash"], [F.col("fund")]) and run_folders(store) == folders
    runs.add_rows(store, "cash", cash(spark, ("A", dt.date(2024, 1, 5), 1.0), (None, None, NAN)))
    assert amounts(store) == before


def test_a_stop_loses_nothing_and_readers_keep_their_files(store, monkeypatch):
    before, early = amounts(store), store.read("cash", LEDGERS["cash"])
    with monkeypatch.context() as m:
        m.setattr(S.Store, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            runs.compact_ledgers(store)
    assert amounts(store) == before
    assert store.compact("cash", LEDGERS["cash"], [F.col("fund")])
    assert early.count() == len(before) and amounts(store) == before
    # Another process does not remove files that it did not write.
    folders = run_folders(store)
    S.Store(store.spark, store.path).remove_replaced("cash")
    assert run_folders(store) == folders


def test_large_groups_fill_several_files(spark, monkeypatch):
    store = S.Store(spark, new_run_dir(spark, "test-compaction"))
    runs.add_rows(store, "cash", cash(spark, *[("A", dt.date(2024, 1, 5), float(i)) for i in range(3000)], ("B", dt.date(2024, 1, 5), 1.0)))
    monkeypatch.setattr(S, "FILE_BYTES", 4096)
    runs.compact_ledgers(store)
    got = {r["fund"]: (r["rows"], r["files"]) for r in runs.stored_months(store).collect()}
    assert got["A"][0] == 3000 and got["A"][1] > 1 and got["B"] == (1, 1)
