"""Jobs over the test tables: reference SQL agreement, reruns, and the odd-row copy."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ledger, steps

TABLES = ["mail_pages", "mail_attachments", "routing_rules", "fx_quotes", "bank_accounts", "statement_files",
          "sheet_rows", "page_texts", "csv_bodies", "file_manifest", "legacy_cash", "legacy_collateral"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall()


ORACLES = [
    (steps.fx_quotes_normalize, steps.FX_QUOTES_NORMALIZE_SQL),
    (steps.fx_snapshot_check, steps.FX_SNAPSHOT_CHECK_SQL),
    (steps.fx_quote_gaps, steps.FX_QUOTE_GAPS_SQL),
    (steps.file_catalog_scan, steps.FILE_CATALOG_SCAN_SQL),
    (steps.expected_statements, steps.EXPECTED_STATEMENTS_SQL),
    (steps.fund_enrich, steps.FUND_ENRICH_SQL),
    (ledger.daily_cash_ledger, ledger.DAILY_CASH_LEDGER_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    got = _rows(job(spark, root).collect())
    want = _rows(_duck(root, sql))
    assert got == want


def test_cash_ledger_rerun_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cash")
    first = _rows(ledger.daily_cash_ledger(spark, root, history_path=path).collect())
    again = _rows(ledger.daily_cash_ledger(spark, root, history_path=path).collect())
    assert first == again
    assert len(first) == len(set(first)) > 0


def test_collateral_ledger_rerun_of_sub_range(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "collateral")
    full = _rows(ledger.daily_collateral_ledger(spark, root, history_path=path).collect())
    part = _rows(ledger.daily_collateral_ledger(spark, root, "2023-06-01", "2023-09-30", history_path=path).collect())
    assert full == part


def test_status_counts_match_ledger(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    status = ledger.statement_status(spark, root, kinds=("cash",))
    ok_rows = sum(r["rows"] for r in status.where("status = 'ok'").collect())
    batch = ledger.statement_batch(ledger.Tables(spark, root), "cash", *ledger.default_range(ledger.Tables(spark, root))).rows
    assert ok_rows == batch.count()
    assert status.where("status = 'missing' and file_id is not null").count() == 0


def test_status_agrees_with_file_resolution(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    key = ["date", "fund_code", "bank_code", "kind"]
    status = ledger.statement_status(spark, root)
    assert status.count() == status.select(*key).distinct().count()
    chosen = ledger.statement_file_resolve(spark, root).select(*key, F.col("file_id").alias("chosen"))
    both = status.join(chosen, key, "full_outer")
    assert both.where("status is null").count() == 0
    assert both.where("not (file_id <=> chosen)").count() == 0
    assert status.where("(rows > 0) <> (status = 'ok')").count() == 0
    assert status.where("status not in ('ok', 'missing', 'empty', 'failed')").count() == 0


@pytest.mark.parametrize("job", [ledger.daily_cash_ledger, ledger.daily_collateral_ledger, ledger.statement_status,
                                 steps.mail_route, steps.attachment_extract,
                                 steps.table_transpose, steps.label_value_extract])
def test_odd_rows_run(spark, data_dir, job):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    assert job(spark, odd).count() >= 0


def test_results_stable_under_repartition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    a = _rows(steps.cash_gs(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = _rows(steps.cash_gs(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b
