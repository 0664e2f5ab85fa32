"""Report jobs over the ledgers, the statement files and the mail (each takes (spark, root))."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.operators import discovery, mail
from ledgerloom.operators import reports as rep
from ledgerloom.plans import ledger as L
from ledgerloom.plans import migrate
from ledgerloom.schemas import ledger_columns
from ledgerloom.session import prepare
from ledgerloom.sources.tables import Tables


def cash_by_currency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's EUR cash per day, bank and currency, from the daily cash ledger."""
    return rep.cash_by_currency_daily(L.daily_cash_ledger(spark, root))


def margin_deficit_report(spark: SparkSession, root: str) -> DataFrame:
    """Fund-bank-days in net deficit, worst first within each date."""
    return rep.margin_deficit_report(L.daily_collateral_ledger(spark, root))


def collateral_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-on-day change of each fund and bank's collateral total and requirement."""
    return rep.collateral_day_change(L.daily_collateral_ledger(spark, root))


def fund_bank_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top three banks by collateral held per fund and day, with their share."""
    return rep.fund_bank_concentration(L.daily_collateral_ledger(spark, root))


def requirement_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of margin requirement per bank."""
    return rep.requirement_quantiles(L.daily_collateral_ledger(spark, root))


def distinct_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per mailbox and UTC day."""
    prepare(spark)
    t = Tables(spark, root)
    return rep.distinct_senders(mail.normalize_senders(mail.scan_messages(t.mail_pages)))


def unmatched_mail_review(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched messages with attachments by sender domain and day."""
    prepare(spark)
    t = Tables(spark, root)
    return rep.unmatched_mail(mail.route(mail.scan_messages(t.mail_pages), t.mail_attachments, t.routing_rules))


def duplicate_attachment_payloads(spark: SparkSession, root: str) -> DataFrame:
    """File attachments whose decoded payloads are identical across records."""
    prepare(spark)
    t = Tables(spark, root)
    return rep.duplicate_payloads(mail.extract_attachments(t.mail_attachments))


def late_statements(spark: SparkSession, root: str) -> DataFrame:
    """Chosen statement files that arrived more than a day after their statement date."""
    prepare(spark)
    t = Tables(spark, root)
    s, e = L.default_range(t)
    return rep.late_statements(L.resolved(t, s, e), t.statement_files)


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Statement files re-sent under the same name, and whether their contents differ."""
    prepare(spark)
    t = Tables(spark, root)
    return rep.restatements(t.statement_files, rep.content_digests(t.sheet_rows, t.csv_bodies, t.page_texts))


def history_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Migrated history rows of every fund and week that holds both cash and collateral."""
    prepare(spark)
    t = Tables(spark, root)
    return rep.covered_weeks(migrate.cash_rows(t.legacy_cash), migrate.collateral_rows(t.legacy_collateral),
                             t.bank_accounts.select(F.col("fund_name").alias("fund")))


def migration_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The older cash ledger against the newly built one, per day, fund and bank that either has."""
    prepare(spark)
    t = Tables(spark, root)
    start, end = L.default_range(t)
    end = min(end, t.legacy_cash.agg(F.max("date")).first()[0] or end)
    names = discovery.fund_names(t.bank_accounts).select(F.col("fund_code").alias("code"), F.col("fund").alias("name"))
    old = migrate.cash_rows(t.legacy_cash).where(F.col("date").between(start, end))
    named = old.join(names, old["fund"] == names["code"], "left").withColumn("fund", F.coalesce("name", "fund"))
    new = L.statement_batch(t, config.CASH, start, end).shared
    return rep.reconcile(named.select(*old.columns), new.select(*old.columns))


def collateral_ledger_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Collateral in EUR per day, fund, bank and statement currency, account-currency amounts of SAXO included."""
    prepare(spark)
    t = Tables(spark, root)
    start, end = L.default_range(t)
    run = L.resolve_run(t, start, end, (config.COLLATERAL,))
    rows = L.statement_batch(t, config.COLLATERAL, start, end, run).shared
    once = rows.groupBy(*ledger_columns(config.COLLATERAL)).agg(F.max(F.col("bank_code") == "SAXO").alias("in_currency"))
    return rep.collateral_by_currency(once.join(run.rates, once["date"] == run.rates["rate_date"], "left"), L.MEASURES)


# Reference SQL (DuckDB, tables as views) for the ledger reports, each over the
# ledger's own reference SQL with an empty starting history.
CASH_BY_CURRENCY_DAILY_SQL = "WITH ledger AS (" + L.DAILY_CASH_LEDGER_SQL + """)
SELECT date, fund, bank, currency, sum(amount_eur) AS amount_eur, count(*) AS rows,
       count(*) FILTER (WHERE amount_eur IS NULL) AS missing_eur
FROM ledger GROUP BY date, fund, bank, currency
"""

MARGIN_DEFICIT_REPORT_SQL = "WITH ledger AS (" + L.DAILY_COLLATERAL_LEDGER_SQL + """),
sums AS (SELECT date, fund, bank, sum(net_excess) AS net_excess FROM ledger GROUP BY date, fund, bank)
SELECT date, fund, bank, net_excess,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY net_excess) AS INTEGER) AS rank
FROM sums WHERE net_excess < 0
"""

COLLATERAL_DAY_CHANGE_SQL = "WITH ledger AS (" + L.DAILY_COLLATERAL_LEDGER_SQL + """),
daily AS (
  SELECT fund, bank, date, sum(total) AS total, sum(requirement) AS requirement
  FROM ledger GROUP BY fund, bank, date
)
SELECT fund, bank, date, total, requirement, lag(date) OVER w AS prev_date,
       total - lag(total) OVER w AS total_change, requirement - lag(requirement) OVER w AS requirement_change
FROM daily WINDOW w AS (PARTITION BY fund, bank ORDER BY date)
"""

FUND_BANK_CONCENTRATION_SQL = "WITH ledger AS (" + L.DAILY_COLLATERAL_LEDGER_SQL + """),
sums AS (SELECT date, fund, bank, sum(total) AS total FROM ledger GROUP BY date, fund, bank),
ranked AS (
  SELECT *, sum(total) OVER (PARTITION BY date, fund) AS all_total,
         row_number() OVER (PARTITION BY date, fund ORDER BY total DESC NULLS LAST, bank) AS rk
  FROM sums
)
SELECT date, fund, bank, total, CASE WHEN all_total <> 0 THEN total / all_total END AS share,
       CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 3
"""

LATE_STATEMENTS_SQL = "WITH resolved AS (" + L.STATEMENT_FILE_RESOLVE_SQL + """)
SELECT r.date, r.fund_code, r.bank_code, r.kind, r.file_id, f.received_at,
       CAST(date_diff('day', r.date, CAST(f.received_at AS DATE)) AS INTEGER) AS lag_days
FROM resolved r JOIN statement_files f ON f.file_id = r.file_id
WHERE f.received_at > CAST(r.date + INTERVAL 2 DAY AS TIMESTAMP)
"""
