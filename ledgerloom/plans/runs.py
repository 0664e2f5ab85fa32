"""Stored runs: file choices kept from day to day, and one fund's ledgers brought up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.operators import banks, discovery, history
from ledgerloom.operators.common import materialize
from ledgerloom.operators.store import Store
from ledgerloom.plans import ledger as L
from ledgerloom.plans import migrate
from ledgerloom.schemas import INPUT_SCHEMAS, LEDGERS, ledger_columns
from ledgerloom.session import arrival_sequence, new_run_dir, prepare
from ledgerloom.sources.tables import Tables

MANIFEST = INPUT_SCHEMAS["file_manifest"]
STATUS_COLUMNS = [*L.KEY, "file_id", "status", "rows", "reason"]


def save_daily_choices(store: Store, t: Tables, start, end, until=None) -> None:
    """Add the file choices of all daily runs up to the day ``until`` (default: the last file's) that the store lacks.

    An empty store starts with the rows of ``file_manifest``.
    """
    if store.is_empty():
        first = arrival_sequence()
        store.write("manifest", t.file_manifest.select(*discovery.MANIFEST_COLUMNS), first)
        store.commit(first)
    files = t.statement_files if until is None else t.statement_files.where(F.to_date("received_at") <= F.lit(until).cast("date"))
    named = L.expected(t, start, end).where(F.col("bank_code").isin(*config.NAME_DATE_LAYOUTS))
    run = arrival_sequence()
    store.write("manifest", discovery.daily_choices(named, files, t.bank_accounts, store.read("manifest", MANIFEST)), run)
    store.commit(run)


def manifest_daily_save(spark: SparkSession, root: str, start=None, end=None, store_path: str | None = None) -> DataFrame:
    """The manifest after a run at the end of every day on which a statement file arrived."""
    prepare(spark)
    t = Tables(spark, root)
    store = Store(spark, store_path or new_run_dir(spark, "manifest"))
    save_daily_choices(store, t, *L.default_range(t, start, end))
    return store.read("manifest", MANIFEST).select(*discovery.MANIFEST_COLUMNS)


def open_store(spark: SparkSession, t: Tables, path: str) -> Store:
    """The ledgers, statement status and manifest at ``path``; a new store starts with the older ledgers and manifest."""
    store = Store(spark, path)
    if store.is_empty():
        run = arrival_sequence()
        store.write("cash", migrate.cash_rows(t.legacy_cash), run)
        store.write("collateral", migrate.known_funds(migrate.collateral_rows(t.legacy_collateral), t.bank_accounts), run)
        store.write("manifest", t.file_manifest.select(*discovery.MANIFEST_COLUMNS), run)
        store.commit(run)
    return store


def run_fund(store: Store, t: Tables, fund_code: str, start, end, rate_day) -> None:
    """Read one fund's statements of a range again and store what is new, all or nothing.

    All amounts are converted at the rates of ``rate_day``.  Stored rows stay as
    they are, and a row equal to a stored one (nulls and NaN are equal) is not
    stored again.  The status of the fund's statements and newly chosen files are
    part of the same commit.
    """
    manifest = store.read("manifest", MANIFEST)
    own = t.replaced(file_manifest=manifest)
    found, run = L.resolve_run(own, start, end, funds=[fund_code], rate_day=rate_day), arrival_sequence()
    for kind in config.KINDS:
        batch, columns = L.statement_batch(own, kind, start, end, found, store=True), ledger_columns(kind)
        store.write(kind, history.new_rows(batch.shared.select(*columns).distinct(), store.read(kind, LEDGERS[kind]), columns, keys=["fund"]), run)
        store.write("status", batch.status.select(*STATUS_COLUMNS), run)
    store.write("manifest", discovery.new_choices(manifest, found.statements, dt.datetime.now(dt.timezone.utc)), run)
    store.commit(run)


def fund_ledger_run(spark: SparkSession, root: str, fund_code: str | None = None, start=None, end=None, rate_day=None,
                    store_path: str | None = None) -> DataFrame:
    """One fund's cash history after its statements of a range were read again at the rates of one day.

    By default the fund is the one with the smallest code, and the rates are those of the range's last day.
    """
    prepare(spark)
    t = Tables(spark, root)
    start, end = L.default_range(t, start, end)
    fund_code = fund_code or t.bank_accounts.agg(F.min("fund_code")).first()[0]
    store = open_store(spark, t, store_path or new_run_dir(spark, "fund-runs"))
    run_fund(store, t, fund_code, start, end, rate_day or end)
    name = discovery.fund_names(t.bank_accounts).where(F.col("fund_code") == fund_code).select("fund")
    return store.read("cash", LEDGERS["cash"]).join(name, "fund", "left_semi").select(*ledger_columns("cash")).distinct()


def add_rows(store: Store, kind: str, rows: DataFrame) -> None:
    """Store the distinct ledger rows that a store lacks (nulls and NaN are equal), in one run."""
    run, columns = arrival_sequence(), ledger_columns(kind)
    store.write(kind, history.new_rows(rows.select(*columns).distinct(), store.read(kind, LEDGERS[kind]), columns), run)
    store.commit(run)


def compact_ledgers(store: Store) -> None:
    """Merge the files of both ledgers, so that each fund's month lies in one file, and remove what that replaced."""
    for kind in config.KINDS:
        store.compact(kind, LEDGERS[kind], [F.col("fund"), F.trunc("date", "month")])
        store.remove_replaced(kind)


def stored_months(store: Store) -> DataFrame:
    """Rows, EUR amount (without nulls and NaN) and files of each fund's month in a store."""
    parts = []
    for kind, amount in ((config.CASH, "amount_eur"), (config.COLLATERAL, "total")):
        rows = store.read(kind, LEDGERS[kind], file="file")
        parts.append(rows.groupBy(F.lit(kind).alias("kind"), "fund", F.trunc("date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.when(~F.isnan(amount), F.col(amount))).alias("eur"),
            F.count_distinct("file.file_path").cast("int").alias("files")))
    return parts[0].unionByName(parts[1])


def history_compaction(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """The months of the older ledgers, stored in one run for each bank and then compacted."""
    prepare(spark)
    t = Tables(spark, root)
    store = Store(spark, store_path or new_run_dir(spark, "compacted"))
    for kind, rows in ((config.CASH, migrate.cash_rows(t.legacy_cash)),
                       (config.COLLATERAL, migrate.known_funds(migrate.collateral_rows(t.legacy_collateral), t.bank_accounts))):
        for (bank,) in rows.select("bank").distinct().sort("bank").collect():  # a handful of names
            add_rows(store, kind, rows.where(F.col("bank").eqNullSafe(F.lit(bank))))
    compact_ledgers(store)
    return stored_months(store)


def statement_values(t: Tables, statements: DataFrame, rates: DataFrame) -> DataFrame:
    """(statement key, value): EUR cash, or total collateral, in the ledger rows of each statement's file; null without any."""
    out = None
    for kind, amount in ((config.CASH, "amount_eur"), (config.COLLATERAL, "total")):
        rows, failed = L.extract(t, kind, banks.read_together(statements.where(F.col("kind") == kind)), rates)
        part = L.of_each_fund(rows.join(failed, L.KEY, "left_anti").groupBy(*L.KEY).agg(F.sum(amount).alias("value")))
        out = part if out is None else out.unionByName(part)
    return out


def restatement_impact(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """What each statement would be worth if the bank's latest copy of its file were read instead of the chosen one.

    Both copies are read in one pass, as two statements that differ in the
    ``latest`` part of their fund code.
    """
    prepare(spark)
    t = Tables(spark, root)
    run = L.resolve_run(t, *L.default_range(t, start, end))
    latest = t.statement_files.groupBy("bank_code", "filename").agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("latest_file_id"))
    sent_again = materialize(run.statements.join(latest, ["bank_code", "filename"]).where("latest_file_id <> file_id"), "restated")

    def copies(file_id: str, is_latest: bool) -> DataFrame:
        return sent_again.withColumns({"file_id": F.col(file_id), "fund_code": F.struct("fund_code", F.lit(is_latest).alias("latest"))})

    values = statement_values(t, copies("file_id", False).unionByName(copies("latest_file_id", True)), run.rates).select(
        "date", "fund_code.*", "bank_code", "kind", "value")
    pairs = values.groupBy(*L.KEY).agg(F.max(F.when(~F.col("latest"), F.col("value"))).alias("used"),
                                       F.max(F.when(F.col("latest"), F.col("value"))).alias("latest"))
    return sent_again.select(*L.KEY, "file_id", "latest_file_id").join(pairs, L.KEY, "left").withColumn(
        "difference", F.col("latest") - F.col("used"))


def cash_change_attribution(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Each day's change of a fund's cash at a bank in a currency, split into balance and exchange rate."""
    prepare(spark)
    t = Tables(spark, root)
    return attribute_changes(L.daily_cash_ledger(spark, root, start, end), t)


def attribute_changes(cash: DataFrame, t: Tables) -> DataFrame:
    """Split the EUR changes of ledger rows between consecutive dates of a fund, bank and currency.

    ``balance_effect`` is the change of the balance at the new rate, and
    ``fx_effect`` the former balance at the new rate less that at the former one.
    Rows without an amount, or in a currency without a rate, are left out.
    """
    code = F.when(F.coalesce("currency", F.lit("")) == "", "EUR").otherwise(F.upper("currency"))
    # Both the dates that need rates and the changes come from the balances, so the ledger is read once for them.
    balances = materialize(cash.where(F.col("amount_ccy").isNotNull()).groupBy("fund", "bank", code.alias("code"), "date").agg(
        F.sum("amount_ccy").alias("balance")), "balances")
    rated = balances.join(L.rate_table(t, balances), F.col("date") == F.col("rate_date")).withColumn("rate", F.try_element_at("rates", "code"))
    rated = rated.where("rate <> 0").select("fund", "bank", "code", "date", "balance", "rate")
    # At most one row for each day in a window.
    before = F.lag(F.struct("date", "balance", "rate")).over(Window.partitionBy("fund", "bank", "code").orderBy("date"))
    return rated.withColumn("p", before).select(
        "fund", "bank", "code", "date", "balance", "rate", F.col("p.date").alias("prev_date"),
        ((F.col("balance") - F.col("p.balance")) / F.col("rate")).alias("balance_effect"),
        (F.col("p.balance") / F.col("rate") - F.col("p.balance") / F.col("p.rate")).alias("fx_effect"))


# Reference SQL (DuckDB, tables as views): the compacted months, from the older ledgers themselves.
HISTORY_COMPACTION_SQL = """
WITH stored AS (
  SELECT DISTINCT 'cash' AS kind, fund, acc_number, date, bank, currency, type, amount_in_ccy AS a, amount_in_eur AS eur, NULL AS b
  FROM legacy_cash
  UNION ALL
  SELECT DISTINCT 'collateral', fund, acc_number, date, bank, currency, NULL, im, total_collat, vm
  FROM legacy_collateral WHERE fund IN (SELECT fund_name FROM bank_accounts)
)
SELECT kind, fund, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       sum(eur) FILTER (NOT isnan(eur)) AS eur, 1 AS files
FROM stored GROUP BY ALL
"""
