"""Statements of several funds that share a file.  All names, accounts and files are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import amounts
from ledgerloom.operators import banks, discovery
from ledgerloom.operators.common import append_folders
from ledgerloom.plans import ledger

DAY = dt.date(2024, 1, 3)


def test_shared_files_are_read_once(spark):
    rows = [(DAY, f, b, "cash", 7, "Oak Fund", f"acc {f}", "entity", 1) for f in ("B", "A") for b in ("GS", "MS")]
    st = spark.createDataFrame(rows, "date date, fund_code string, bank_code string, kind string, file_id long, fund string, "
                                     "account string, entity string, table_page int")
    read = banks.read_together(st)
    assert sorted((r["bank_code"], r["fund_code"], r["account"]) for r in read.collect()) == [
        ("GS", ["A", "B"], None), ("MS", ["A"], "acc A"), ("MS", ["B"], "acc B")]
    keys = lambda t: sorted(map(tuple, t.select("fund_code", "bank_code").collect()))
    assert keys(ledger.of_each_fund(read)) == keys(st)


def test_first_file_by_name_is_the_smallest_candidate(spark):
    accounts = spark.createDataFrame([("GS", f, f"Oak {f}", f"0{f}", "entity", 1) for f in "ABC"] + [("MS", "A", "Oak A", "0077", "entity", 1)],
                                     "bank_code string, fund_code string, fund_name string, account string, entity string, table_page int")
    names = [("GS", "CASH_POSITIONS_OAK_03_Jan_2024_b.xlsx"), ("GS", "CASH_POSITIONS_OAK_03_Jan_2024.xlsx"),
             ("GS", "CASH_POSITIONS_OAK_03_Jan_2024.xlsx"), ("GS", "COLLATERAL_STATEMENT_OAK_03_Jan_2024.pdf"),
             ("MS", "CashActivity_0077_20240103.xlsx"), ("GS", "CASH_POSITIONS_ELM_03_Jan_2024.xlsx")]
    files = spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "file_id long, bank_code string, filename string")
    expected = discovery.expected_statements(accounts, DAY, DAY)
    best = discovery.match_by_name(expected, files, accounts).groupBy(*discovery.KEY).agg(F.min(F.struct("filename", "file_id")).alias("b"))
    want = set(map(tuple, best.select(*discovery.KEY, "b.file_id", "b.filename").collect()))
    assert set(map(tuple, discovery.first_by_name(expected, files, accounts).collect())) == want and len(want) == 7


def test_every_date_has_the_shape_of_its_layout(spark):
    texts = ["5-Jan-2024", "05-JAN-2024", "2024-1-5", "2024-01-05", "5/1/2024", "05/01/2024", "Jan 5, 2024", "jan 05, 2024", "-5.0", "(3)",
             "1-2", "a-b-c", "30/2/2024", "2024-13-01", "12:30:00", "-", ""]
    rows = spark.createDataFrame([(t + end,) for t in texts for end in ("", " 1:02:03")], "s string")
    plain = F.coalesce(*[F.try_to_date("s", layout) for layout in amounts.DATE_LAYOUTS])
    timed = F.coalesce(*[F.try_to_timestamp("s", F.lit(f"{layout} H:m:s")) for layout in amounts.DATE_LAYOUTS], plain.cast("timestamp"))
    got = rows.select("s", amounts.cast_date("s").alias("d"), plain.alias("p"), amounts.cast_timestamp("s").alias("t"), timed.alias("q")).collect()
    assert [r for r in got if r["d"] != r["p"] or r["t"] != r["q"]] == [] and sum(r["d"] is not None for r in got) == 8


def test_rows_of_a_shared_file_are_read_once_for_all_fund_names(spark):
    # A and B are codes of one fund; C has another name.  All read file 7, and A and B another file with the same rows.
    funds = [("A", "Oak One"), ("B", "Oak One"), ("C", "Oak Two")]
    rows = [(DAY, code, "GS", "cash", 7, name, f"acc {code}", "entity", 1) for code, name in funds]
    rows += [(DAY, code, "EDB", "cash", 8, name, f"acc {code}", "entity", 1) for code, name in funds[:2]]
    st = spark.createDataFrame(rows, "date date, fund_code string, bank_code string, kind string, file_id long, fund string, "
                                     "account string, entity string, table_page int")
    served = banks.first_readers(banks.read_together(st))
    assert sorted((r["bank_code"], r["fund"], r["reader"]) for r in served.collect()) == [
        ("EDB", "Oak One", "A"), ("GS", "Oak One", "A"), ("GS", "Oak Two", "A")]
    cells = [(bank, file_id, amount) for bank, file_id, amount in (("GS", 7, 1.0), ("GS", 7, 1.0), ("GS", 7, None), ("EDB", 8, 1.0))]
    read = spark.createDataFrame([(DAY, "A", b, "cash", i, "Oak One", "1", "bank", "EUR", "Held", a, 1.0, a) for b, i, a in cells],
                                 "date date, fund_code string, bank_code string, kind string, file_id long, fund string, account string, "
                                 "bank string, currency string, type string, amount_ccy double, fx_rate double, amount_eur double")
    assert ledger.of_each_fund(ledger.of_each_name(read, served)).count() == 3 * 3 + 2
    found = ledger.distinct_rows(ledger.Batch(None, None, None, read, served), "cash")
    assert sorted((r["fund"], r["fund_code"], r["amount_ccy"] or 0.0) for r in found.collect()) == [
        ("Oak One", "A", 0.0), ("Oak One", "A", 1.0), ("Oak Two", "C", 0.0), ("Oak Two", "C", 1.0)]


def test_folders_of_a_small_table_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "id % 40 AS folder")
    append_folders(rows, ["folder"], str(tmp_path / "t"))
    files = [f.parent.name + f.name[:10] for f in (tmp_path / "t").rglob("*.parquet")]
    assert len(files) == 40 and len({f[-5:] for f in files}) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400


def test_expected_statements_are_not_sorted(spark):
    accounts = spark.createDataFrame([("MS", f, f"Oak {f}", f"0{f}", "entity", 1) for f in "ABC"],
                                     "bank_code string, fund_code string, fund_name string, account string, entity string, table_page int")
    files = spark.createDataFrame([(1, "MS", "b.xlsx"), (2, "MS", "a.xlsx"), (3, "MS", "a.xlsx")], "file_id long, bank_code string, filename string")
    manifest = spark.createDataFrame([(DAY, "A", "MS", "cash", "a.xlsx", 1), (DAY, "A", "MS", "cash", "b.xlsx", 2), (DAY, "B", "MS", "cash", "c.xlsx", 1)],
                                     "date date, fund_code string, bank_code string, kind string, filename string, written_at long")
    expected = discovery.expected_statements(accounts, DAY, DAY + dt.timedelta(days=30))
    found = discovery.manifest_resolve(expected, manifest, files)
    assert sorted(map(tuple, found.select("fund_code", "filename", "file_id").collect()), key=str) == [("A", "a.xlsx", 2), ("B", "c.xlsx", None)]
    assert "ShuffledHashJoin [date" in found._jdf.queryExecution().executedPlan().toString()


def test_names_are_cut_on_all_cores(spark):
    files = spark.createDataFrame([(i, "MS", f"CashActivity_{i:04}.xlsx") for i in range(20)], "file_id long, bank_code string, filename string").coalesce(1)
    tokens = spark.createDataFrame([("MS", "A", "0007"), ("MS", "B", "001")], "bank_code string, fund_code string, token string")
    found = discovery.files_of_tokens(files, tokens)
    assert sorted(r["file_id"] for r in found.collect()) == [1, 7, *range(10, 20)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
