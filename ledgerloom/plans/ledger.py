"""Daily consolidation: expected statements to ledgers, status and history.

One plan per kind handles every date, fund and bank of the range:

1. expected statements (weekday x fund/bank x kind) and the file chosen
   for each (manifest first, else each bank's own file tests);
2. the rate map of every statement date (nearest complete quote day);
3. the five bank layouts of the kind, each a join of its chosen files'
   rows to the statement table, unioned by name;
4. statements a layout rejects are kept out of the ledger and reported;
5. the new distinct rows are appended to the history.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import fx
from ledgerloom.functions.dates import as_date_literal
from ledgerloom.operators import banks, discovery, history
from ledgerloom.operators import rows as R
from ledgerloom.operators.common import materialize, union_all
from ledgerloom.schemas import ledger_columns
from ledgerloom.session import arrival_sequence, new_run_dir, prepare
from ledgerloom.sources.tables import Tables

KEY = ["date", "fund_code", "bank_code", "kind"]
MEASURES = ["total", "im", "vm", "requirement", "net_excess"]


class Batch(NamedTuple):
    rows: DataFrame      # ledger rows of accepted statements, with the statement key and file_id
    shared: DataFrame    # the same, once for all statements that read a file alike; fund_code lists theirs
    status: DataFrame    # one row per expected statement
    read: DataFrame      # the rows of each file once for all funds, under the code of its first reader
    served: DataFrame    # the funds that each reader serves (banks.first_readers)


def default_range(t: Tables, start=None, end=None) -> tuple:
    """Missing bounds default to the first and last quoted day of the market data."""
    if start is None or end is None:
        lo, hi = discovery.data_span(t.fx_quotes)
        start = lo if start is None else start
        end = hi if end is None else end
    return start, end


def expected(t: Tables, start, end, kinds=config.KINDS) -> DataFrame:
    return discovery.expected_statements(t.bank_accounts, start, end, kinds)


def resolved(t: Tables, start, end, kinds=config.KINDS) -> DataFrame:
    """The chosen file of each expected statement (statement_file_resolve)."""
    return discovery.resolve_files(expected(t, start, end, kinds), t.statement_files, t.sheet_rows,
                                   t.file_manifest, t.bank_accounts)


def rate_table(t: Tables, dates: DataFrame) -> DataFrame:
    """Per-date rate maps for the given dates, materialized and broadcast when small."""
    rates = fx.daily_rates(t.fx_quotes, dates.select(F.col("date").alias("rate_date")).distinct())
    return materialize(fx.rate_maps(rates), "rates")


def chosen_rows(sheet_rows: DataFrame, statements: DataFrame, kind: str) -> DataFrame:
    """The rows of ``sheet_rows`` that belong to a chosen file, materialized once."""
    files = statements.select("file_id").distinct()
    return materialize(sheet_rows.join(files, "file_id", "left_semi"), f"sheet-rows-{kind}")


def extract(t: Tables, kind: str, statements: DataFrame, rates: DataFrame, codes=config.BANKS) -> tuple[DataFrame, DataFrame]:
    """Run the layouts of the banks ``codes`` for ``kind``; returns (tagged rows, failed statements with their ``reason``).

    Only the tables that these layouts need are read.  For several banks, the
    cell rows of the chosen files are read from ``sheet_rows`` once and written
    under the shared folder, so the large table is not scanned for each layout.
    """
    in_sheets = [b for b in codes if b in (banks.CASH_SHEETS if kind == config.CASH else ("MS", "UBS", "EDB"))]
    parts = []
    if in_sheets:
        sheet_rows = chosen_rows(t.sheet_rows, statements, kind) if len(in_sheets) > 1 else t.sheet_rows.join(
            statements.select("file_id").distinct(), "file_id", "left_semi")
        errors = banks.decode_errors(sheet_rows)
        if kind == config.CASH:
            parts.append(banks.cash_sheets(statements, sheet_rows, rates, errors, in_sheets))
        else:
            if "MS" in codes:
                parts.append(banks.collateral_ms(statements, sheet_rows, errors))
            if "UBS" in codes:
                parts.append(banks.collateral_ubs(statements, sheet_rows, rates, errors))
            if "EDB" in codes:
                parts.append(banks.collateral_edb(statements, sheet_rows, rates, errors))
    if kind == config.COLLATERAL and "GS" in codes:
        parts.append(banks.collateral_gs(statements, t.page_texts, rates))
    if "SAXO" in codes:
        csv_rows = R.scan_csv_bodies(t.csv_bodies.join(statements.where(F.col("bank_code") == "SAXO").select("file_id"),
                                                       "file_id", "left_semi"))
        parts.append(banks.cash_saxo(statements, csv_rows, rates) if kind == config.CASH else banks.collateral_saxo(statements, csv_rows))
    rows = union_all([p.rows for p in parts], banks.tagged_columns(kind))
    failed = banks.first_reasons(union_all([p.checks for p in parts], [*KEY, "reason"]))
    if kind == config.COLLATERAL:
        rows = banks.without_negative_zero(rows, MEASURES)
    return rows, failed


def of_each_fund(shared: DataFrame) -> DataFrame:
    """Each row once for every code in its list ``fund_code``."""
    return shared.select(*[F.explode(c).alias(c) if c == "fund_code" else c for c in shared.columns])


def of_each_name(read: DataFrame, served: DataFrame) -> DataFrame:
    """Rows of first readers once for every fund name they serve; ``fund_code`` lists the codes of that name."""
    names = served.select("date", "bank_code", "kind", "reader", "fund_code", "fund")
    found = read.withColumnRenamed("fund_code", "reader").drop("fund").join(names, ["date", "bank_code", "kind", "reader"])
    return found.select(*read.columns)


def distinct_rows(batch: Batch, kind: str) -> DataFrame:
    """Each distinct ledger row of a batch once, with the smallest ``fund_code`` that gave it.

    Repeats are removed before every fund gets its own copy of the rows it
    shares.  Only rows found in several files are compared again after that.
    """
    columns = ledger_columns(kind)
    found = materialize(batch.read.groupBy(*[c for c in columns if c != "fund"]).agg(
        F.collect_set(F.struct("bank_code", F.col("fund_code").alias("reader"))).alias("readers")), f"distinct-{kind}")
    names = batch.served.select("date", "bank_code", "reader", "fund", F.get("fund_code", F.lit(0)).alias("fund_code"))

    def of_funds(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.inline("readers")).join(
            names, ["date", "bank_code", "reader"]).select(*columns, "fund_code")

    once, again = of_funds(found.where(F.size("readers") == 1)), of_funds(found.where(F.size("readers") > 1))
    return once.unionByName(again.groupBy(*columns).agg(F.min("fund_code").alias("fund_code")))


class Resolution(NamedTuple):
    expected: DataFrame    # every expected statement of the run
    statements: DataFrame  # chosen file of each, enriched and materialized
    rates: DataFrame       # rate maps of the statement dates, materialized
    codes: tuple[str, ...]  # banks of the run


def snapshot_rates(t: Tables, dates: DataFrame, day) -> DataFrame:
    """The rates of one ``day`` for all the given dates."""
    wanted = dates.sparkSession.range(1).select(as_date_literal(day).alias("rate_date"))
    found = fx.rate_maps(fx.daily_rates(t.fx_quotes, wanted)).first()  # one rate for each currency
    rates = F.create_map(*[F.lit(x) for pair in sorted((found["rates"] if found else {}).items()) for x in pair])
    return dates.select(F.col("date").alias("rate_date")).distinct().withColumn("rates", rates.cast("map<string,double>"))


def resolve_run(t: Tables, start, end, kinds=config.KINDS, codes=config.BANKS, funds: list[str] | None = None,
                rate_day=None) -> Resolution:
    """Expected statements, their chosen files and the rates of their dates, computed once per run.

    ``codes`` and ``funds`` (fund codes; None means all) limit the run to some banks and funds.
    With ``rate_day``, all amounts are converted at that day's rates.
    """
    exp = expected(t, start, end, kinds).where(F.col("bank_code").isin(*codes))
    if funds is not None:
        exp = exp.where(F.col("fund_code").isin(*funds))
    res = discovery.resolve_files(exp, t.statement_files, t.sheet_rows, t.file_manifest, t.bank_accounts, codes)
    st = materialize(discovery.enrich(res, t.bank_accounts), "statements")
    rates = rate_table(t, st) if rate_day is None else snapshot_rates(t, st, rate_day)
    return Resolution(exp, st, rates, tuple(codes))


def statement_batch(t: Tables, kind: str, start, end, run: Resolution | None = None, store: bool = False) -> Batch:
    """Ledger rows of accepted statements and the status of every expected statement.

    With ``store`` the rows are written first, so that using both parts reads the statements once.
    """
    run = run or resolve_run(t, start, end, (kind,))
    st = run.statements.where(F.col("kind") == kind)
    served = materialize(banks.first_readers(banks.read_together(st)), f"readers-{kind}")
    first = served.where(F.get("fund_code", F.lit(0)) == F.col("reader")).withColumn("fund_code", F.col("reader")).drop("reader")
    rows, failed = extract(t, kind, first, run.rates, run.codes)
    failed = materialize(failed, f"failed-{kind}") if store else failed
    accepted = rows.join(failed, KEY, "left_anti")
    accepted = materialize(accepted, f"accepted-{kind}") if store else accepted
    counts = of_each_fund(of_each_name(accepted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")), served))
    failed = of_each_fund(of_each_name(failed, served))
    status = (
        run.expected.where(F.col("kind") == kind)
        .join(st.select(*KEY, "file_id"), KEY, "left")
        .join(failed, KEY, "left")
        .join(counts, KEY, "left")
        .select(
            *KEY,
            F.col("file_id").cast("long").alias("file_id"),
            F.when(F.col("file_id").isNull(), "missing")
            .when(F.col("reason").isNotNull(), "failed")
            .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "empty")
            .otherwise("ok").alias("status"),
            F.when(F.col("file_id").isNotNull() & F.col("reason").isNull(), F.coalesce("n", F.lit(0)))
            .otherwise(F.lit(0)).cast("long").alias("rows"),
            "reason",
        )
    )
    shared = of_each_name(accepted, served)
    return Batch(of_each_fund(shared), shared, status, accepted, served)


def daily_ledger(spark: SparkSession, root: str, kind: str, start=None, end=None, history_path: str | None = None,
                 funds: list[str] | None = None) -> DataFrame:
    """Build the ledger of ``kind`` for a range and merge it into the stored history.

    Returns the full history after the run.  Without ``history_path`` a
    fresh history folder is taken under the shared folder (an empty
    starting history).  ``funds`` limits the run to these fund codes.  The status
    of every expected statement is stored beside the history (``stored_status``).
    """
    prepare(spark)
    t = Tables(spark, root)
    start, end = default_range(t, start, end)
    path = (history_path or new_run_dir(spark, f"history-{kind}")).rstrip("/")
    batch = statement_batch(t, kind, start, end, resolve_run(t, start, end, (kind,), funds=funds), store=True)
    sequence = arrival_sequence()
    batch.status.withColumn("batch_seq", F.lit(sequence)).write.mode("append").parquet(f"{path}-status")
    return history.append_distinct(spark, distinct_rows(batch, kind), path, kind, sequence)


def stored_status(spark: SparkSession, history_path: str) -> DataFrame:
    """Status of every statement in the last run that looked for it, from the runs that built a history."""
    runs = spark.read.parquet(f"{history_path.rstrip('/')}-status")
    last = F.max_by(F.struct("file_id", "status", "rows"), "batch_seq").alias("last")
    return runs.groupBy(*KEY).agg(last).select(*KEY, "last.*")


# ----------------------------------------------------------------- queries

def daily_cash_ledger(spark: SparkSession, root: str, start=None, end=None, history_path: str | None = None) -> DataFrame:
    """Cash ledger of every weekday, fund and bank in the range, merged into history."""
    return daily_ledger(spark, root, config.CASH, start, end, history_path)


def daily_collateral_ledger(spark: SparkSession, root: str, start=None, end=None,
                            history_path: str | None = None) -> DataFrame:
    """Collateral ledger of every weekday, fund and bank in the range, merged into history."""
    return daily_ledger(spark, root, config.COLLATERAL, start, end, history_path)


def statement_status(spark: SparkSession, root: str, start=None, end=None, kinds=config.KINDS) -> DataFrame:
    """ok, missing, empty or failed for every expected statement, with its file and row count."""
    prepare(spark)
    t = Tables(spark, root)
    start, end = default_range(t, start, end)
    run = resolve_run(t, start, end, kinds)
    parts = [statement_batch(t, k, start, end, run).status for k in kinds]
    return union_all(parts, [*KEY, "file_id", "status", "rows"])


def statement_status_by_reason(spark: SparkSession, root: str, start=None, end=None, kinds=config.KINDS) -> DataFrame:
    """Why each failed statement failed: the first of ``config.FAILURE_REASONS`` that holds.

    A file of any bank that could not be decoded counts as ``decode_error``.
    """
    prepare(spark)
    t = Tables(spark, root)
    start, end = default_range(t, start, end)
    run = resolve_run(t, start, end, kinds)
    failed = union_all([statement_batch(t, k, start, end, run).status for k in kinds], [*KEY, "file_id", "status", "reason"]).where(
        F.col("status") == "failed")
    unread = banks.decode_errors(t.sheet_rows).withColumn("unread", F.lit(True))
    return failed.join(unread, "file_id", "left").select(
        *KEY, "file_id", F.when(F.col("unread"), "decode_error").otherwise(F.col("reason")).alias("reason"))


def statement_file_resolve(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The one file chosen for each expected statement, and whether the manifest chose it."""
    prepare(spark)
    t = Tables(spark, root)
    start, end = default_range(t, start, end)
    return resolved(t, start, end)


def bank_rows(spark: SparkSession, root: str, bank: str, kind: str, start=None, end=None) -> DataFrame:
    """Ledger rows one bank layout gives for its accepted statements in the range."""
    prepare(spark)
    t = Tables(spark, root)
    start, end = default_range(t, start, end)
    run = resolve_run(t, start, end, (kind,), (bank,))
    return statement_batch(t, kind, start, end, run).rows.select(*ledger_columns(kind))


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# Reference SQL (DuckDB, tables as views): the cash ledger of the quote span with an empty
# starting history, written independently of the Spark plan above.
DAILY_CASH_LEDGER_SQL = r"""
WITH span AS (SELECT min(quote_date) AS a, max(quote_date) AS b FROM fx_quotes),
days AS (
  SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
),
funds AS (SELECT fund_code, min(fund_name) AS fund FROM bank_accounts GROUP BY ALL),
accts AS (
  SELECT bank_code, fund_code, min(account) AS account, arg_min(entity, account) AS entity
  FROM bank_accounts GROUP BY ALL
),
expected AS (
  SELECT d.date, p.fund_code, p.bank_code FROM days d, (SELECT DISTINCT fund_code, bank_code FROM bank_accounts) p
),
st AS (SELECT e.*, f.fund, a.account, a.entity FROM expected e
       LEFT JOIN funds f USING (fund_code) LEFT JOIN accts a USING (bank_code, fund_code)),
manifest_first AS (
  SELECT date, bank_code, fund_code, arg_min(filename, (written_at, filename)) AS filename
  FROM file_manifest WHERE kind = 'cash' GROUP BY ALL
),
by_name AS (SELECT bank_code, filename, min(file_id) AS file_id FROM statement_files GROUP BY ALL),
cached AS (
  SELECT s.date, s.fund_code, s.bank_code, b.file_id FROM st s
  JOIN manifest_first m ON m.date = s.date AND m.bank_code = s.bank_code AND m.fund_code = s.fund_code
  JOIN by_name b ON b.bank_code = s.bank_code AND b.filename = m.filename
  WHERE s.bank_code <> 'UBS'
),
ubs_top AS (
  SELECT r.file_id, r.cells[1] AS c0 FROM sheet_rows r WHERE r.row_no IN (0, 1)
),
cands AS (
  SELECT s.date, s.fund_code, s.bank_code, f.file_id, f.filename FROM st s
  JOIN statement_files f ON f.bank_code = s.bank_code
  WHERE (s.bank_code = 'MS' AND contains(f.filename, strftime(s.date, '%Y%m%d'))
         AND contains(f.filename, s.account) AND contains(f.filename, 'CashActivity'))
     OR (s.bank_code = 'GS' AND contains(f.filename, strftime(s.date, '%d_%b_%Y'))
         AND contains(f.filename, split_part(upper(trim(s.fund)), ' ', 1))
         AND starts_with(f.filename, 'CASH_POSITIONS')
         AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx'))
     OR (s.bank_code = 'SAXO' AND contains(f.filename, strftime(s.date, '%d-%m-%Y'))
         AND contains(f.filename, 'AccountStatement') AND contains(f.filename, s.account))
     OR (s.bank_code = 'EDB' AND contains(f.filename, strftime(s.date, '%Y%m%d'))
         AND contains(f.filename, replace(regexp_replace(trim(s.fund), '\s+', ' ', 'g'), ' ', '_')))
     OR (s.bank_code = 'UBS' AND contains(f.filename, 'Holdings') AND contains(f.filename, s.account)
         AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx')
         AND EXISTS (SELECT 1 FROM ubs_top u WHERE u.file_id = f.file_id
                     AND starts_with(u.c0, strftime(s.date, '%b ') || CAST(day(s.date) AS VARCHAR) || strftime(s.date, ', %Y'))))
),
discovered AS (
  SELECT date, fund_code, bank_code, arg_min(file_id, (filename, file_id)) AS file_id FROM cands
  WHERE (date, fund_code, bank_code) NOT IN (SELECT (date, fund_code, bank_code) FROM cached)
  GROUP BY ALL
),
chosen AS (
  SELECT c.*, s.fund, s.account, s.entity FROM (SELECT * FROM cached UNION ALL SELECT * FROM discovered) c
  JOIN st s USING (date, fund_code, bank_code)
  WHERE c.file_id NOT IN (SELECT file_id FROM sheet_rows WHERE error IS NOT NULL)
),
valid_q AS (
  SELECT * FROM fx_quotes
  WHERE ticker IN ('EURUSD=X','EURCHF=X','EURGBP=X','EURJPY=X','EURAUD=X')
    AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
),
complete AS (SELECT quote_date FROM valid_q GROUP BY ALL HAVING count(DISTINCT ticker) = 5),
wanted AS (SELECT DISTINCT date FROM chosen),
nearest AS (
  SELECT w.date,
         (SELECT max(quote_date) FROM complete c WHERE c.quote_date <= w.date) AS p,
         (SELECT min(quote_date) FROM complete c WHERE c.quote_date >= w.date) AS n
  FROM wanted w
),
source AS (
  SELECT date, CASE WHEN p = date THEN p WHEN p IS NULL THEN n WHEN n IS NULL THEN p
                    WHEN date_diff('day', p, date) < date_diff('day', date, n) THEN p ELSE n END AS src
  FROM nearest
),
rates AS (
  SELECT s.date, substr(upper(q.ticker), 4, 3) AS currency, max(q.close) AS rate
  FROM source s JOIN valid_q q ON q.quote_date = s.src GROUP BY ALL
  UNION ALL SELECT date, 'EUR', 1.0 FROM source WHERE src IS NOT NULL
),
grid AS (
  SELECT c.*, r.row_no, r.cells FROM chosen c JOIN sheet_rows r USING (file_id)
  WHERE r.cells IS NOT NULL AND c.bank_code IN ('MS', 'GS', 'EDB', 'UBS')
),
header AS (
  SELECT file_id, arg_min(cells, row_no) AS header, min(row_no) AS header_row FROM grid
  WHERE (bank_code IN ('MS', 'EDB') AND row_no = 0) OR (bank_code = 'GS' AND row_no = 9)
     OR (bank_code = 'UBS' AND row_no > 0 AND len(list_filter(cells, lambda x: x IS NULL)) = 0)
  GROUP BY ALL
),
data AS (
  SELECT g.*, list_transform(h.header, lambda x: trim(x)) AS hdr FROM grid g JOIN header h USING (file_id)
  WHERE g.row_no > h.header_row
),
fields AS (
  SELECT *, cells[list_position(hdr, 'ccy')] AS ms_ccy, cells[list_position(hdr, 'quantity')] AS ms_qty,
         cells[list_position(hdr, 'Actual/Pending')] AS gs_marker,
         cells[list_position(hdr, 'TYPE')] AS edb_type, cells[list_position(hdr, 'DESCRIPTION')] AS edb_desc
  FROM data
),
ms AS (
  SELECT fund, account, date, entity AS bank, ms_ccy AS currency, 'Held' AS type,
         CASE WHEN trim(ms_qty) IN ('', '-', '–', '—') OR ms_qty IS NULL THEN NULL
              ELSE (CASE WHEN starts_with(trim(ms_qty), '(') AND ends_with(trim(ms_qty), ')') THEN -1 ELSE 1 END)
                   * TRY_CAST(nullif(regexp_extract(replace(trim(ms_qty), ',', ''), '[-+]?\d+(?:\.\d+)?', 0), '') AS DOUBLE)
         END AS amount_ccy
  FROM fields WHERE bank_code = 'MS' AND len(list_filter(cells, lambda x: x IS NOT NULL AND trim(x) <> '')) > 0
),
gs AS (
  SELECT fund, cells[list_position(hdr, 'Account Number')] AS account, date,
         cells[list_position(hdr, 'GS Entity')] AS bank, cells[list_position(hdr, 'Currency')] AS currency,
         cells[list_position(hdr, 'Post/Held')] AS type, TRY_CAST(trim(cells[list_position(hdr, 'Quantity')]) AS DOUBLE) AS amount_ccy
  FROM fields WHERE bank_code = 'GS' AND gs_marker IS NOT NULL
),
edb AS (
  SELECT fund, cells[list_position(hdr, 'ACCOUNT')] AS account, date, 'EDB' AS bank,
         cells[list_position(hdr, 'CURRENCY')] AS currency, edb_desc AS type,
         TRY_CAST(trim(cells[list_position(hdr, 'AMOUNT')]) AS DOUBLE) AS amount_ccy
  FROM fields WHERE bank_code = 'EDB' AND edb_type = 'CURRENT' AND edb_desc IN ('COLLATERAL BALANCE', 'INITIAL MARGIN')
),
ubs AS (
  SELECT fund, cells[list_position(hdr, 'Cusip/ISIN')] AS account, date, 'UBS AG' AS bank,
         cells[list_position(hdr, 'CCY (Issue)')] AS currency, 'Held' AS type,
         TRY_CAST(trim(cells[list_position(hdr, 'Quantity')]) AS DOUBLE) AS amount_ccy
  FROM fields WHERE bank_code = 'UBS' AND len(list_filter(cells, lambda x: x IS NULL)) = 0
),
csv_lines AS (
  SELECT c.fund, c.date, list_transform(string_split(regexp_replace(b.body, '^\x{FEFF}', ''), chr(10)),
                                        lambda x: rtrim(x, chr(13))) AS lines
  FROM chosen c JOIN csv_bodies b USING (file_id) WHERE c.bank_code = 'SAXO'
),
csv_rows AS (
  SELECT fund, date, list_transform(string_split(lines[1], ';'), lambda x: trim(x)) AS hdr, string_split(l, ';') AS v
  FROM (SELECT fund, date, lines, unnest(lines[2:]) AS l FROM csv_lines) WHERE trim(l) <> ''
),
saxo AS (
  SELECT fund, v[list_position(hdr, 'Account')] AS account, date, 'Saxo Bank' AS bank,
         v[list_position(hdr, 'AccountCurrency')] AS currency, 'Held' AS type,
         TRY_CAST(nullif(trim(v[list_position(hdr, 'Balance')]), '') AS DOUBLE) AS amount_ccy
  FROM csv_rows
),
all_rows AS (SELECT * FROM ms UNION ALL SELECT * FROM gs UNION ALL SELECT * FROM edb
             UNION ALL SELECT * FROM ubs UNION ALL SELECT * FROM saxo)
SELECT DISTINCT a.fund, a.account, a.date, a.bank, a.currency, a.type, a.amount_ccy,
       coalesce(nullif(rr.rate, 0), 1.0) AS fx_rate,
       CASE WHEN a.currency IS NULL OR a.currency = '' OR upper(a.currency) = 'EUR' THEN a.amount_ccy
            ELSE a.amount_ccy / nullif(ru.rate, 0) END AS amount_eur
FROM all_rows a
LEFT JOIN rates ru ON ru.date = a.date AND ru.currency = upper(a.currency)
LEFT JOIN rates rr ON rr.date = a.date AND rr.currency = a.currency
"""


# Reference SQL (DuckDB, tables as views): the collateral ledger of the quote span with an
# empty starting history, written independently of the Spark plan above.
DAILY_COLLATERAL_LEDGER_SQL = r"""
WITH span AS (SELECT min(quote_date) AS a, max(quote_date) AS b FROM fx_quotes),
days AS (
  SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
),
funds AS (SELECT fund_code, min(fund_name) AS fund FROM bank_accounts GROUP BY ALL),
accts AS (
  SELECT bank_code, fund_code, min(account) AS account, arg_min(entity, account) AS entity,
         arg_min(table_page, account) AS table_page
  FROM bank_accounts GROUP BY ALL
),
st AS (
  SELECT d.date, p.fund_code, p.bank_code, f.fund, a.account, a.entity, a.table_page
  FROM days d, (SELECT DISTINCT fund_code, bank_code FROM bank_accounts) p
  LEFT JOIN funds f ON f.fund_code = p.fund_code
  LEFT JOIN accts a ON a.bank_code = p.bank_code AND a.fund_code = p.fund_code
),
manifest_first AS (
  SELECT date, bank_code, fund_code, arg_min(filename, (written_at, filename)) AS filename
  FROM file_manifest WHERE kind = 'collateral' GROUP BY ALL
),
by_name AS (SELECT bank_code, filename, min(file_id) AS file_id FROM statement_files GROUP BY ALL),
cached AS (
  SELECT s.date, s.fund_code, s.bank_code, b.file_id FROM st s
  JOIN manifest_first m ON m.date = s.date AND m.bank_code = s.bank_code AND m.fund_code = s.fund_code
  JOIN by_name b ON b.bank_code = s.bank_code AND b.filename = m.filename
  WHERE s.bank_code <> 'UBS'
),
sheets AS (SELECT file_id, any_value(sheet_name) AS sheet_name FROM sheet_rows WHERE row_no = 0 GROUP BY ALL),
cands AS (
  SELECT s.date, s.fund_code, s.bank_code, f.file_id, f.filename FROM st s
  JOIN statement_files f ON f.bank_code = s.bank_code
  LEFT JOIN sheets sh ON sh.file_id = f.file_id
  WHERE (s.bank_code = 'MS' AND contains(f.filename, strftime(s.date, '%Y%m%d'))
         AND contains(f.filename, s.account) AND contains(f.filename, 'MarginSummary'))
     OR (s.bank_code = 'GS' AND contains(f.filename, strftime(s.date, '%d_%b_%Y'))
         AND contains(f.filename, split_part(upper(trim(s.fund)), ' ', 1))
         AND starts_with(f.filename, 'COLLATERAL_STATEMENT') AND lower(f.filename) LIKE '%pdf')
     OR (s.bank_code = 'SAXO' AND contains(f.filename, strftime(s.date, '%d-%m-%Y'))
         AND contains(f.filename, 'AccountStatement') AND contains(f.filename, s.account))
     OR (s.bank_code = 'EDB' AND contains(f.filename, strftime(s.date, '%Y%m%d'))
         AND contains(f.filename, replace(regexp_replace(trim(s.fund), '\s+', ' ', 'g'), ' ', '_')))
     OR (s.bank_code = 'UBS' AND contains(f.filename, 'Collateral') AND contains(f.filename, s.account)
         AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx')
         AND ends_with(sh.sheet_name, strftime(s.date, '%Y%m%d')))
),
discovered AS (
  SELECT date, fund_code, bank_code, arg_min(file_id, (filename, file_id)) AS file_id FROM cands
  WHERE (date, fund_code, bank_code) NOT IN (SELECT (date, fund_code, bank_code) FROM cached)
  GROUP BY ALL
),
chosen AS (
  SELECT c.*, s.fund, s.account, s.entity, s.table_page
  FROM (SELECT * FROM cached UNION ALL SELECT * FROM discovered) c JOIN st s USING (date, fund_code, bank_code)
  WHERE c.file_id NOT IN (SELECT file_id FROM sheet_rows WHERE error IS NOT NULL)
),
valid_q AS (
  SELECT * FROM fx_quotes
  WHERE ticker IN ('EURUSD=X','EURCHF=X','EURGBP=X','EURJPY=X','EURAUD=X')
    AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
),
complete AS (SELECT quote_date FROM valid_q GROUP BY ALL HAVING count(DISTINCT ticker) = 5),
nearest AS (
  SELECT w.date,
         (SELECT max(quote_date) FROM complete c WHERE c.quote_date <= w.date) AS p,
         (SELECT min(quote_date) FROM complete c WHERE c.quote_date >= w.date) AS n
  FROM (SELECT DISTINCT date FROM chosen) w
),
source AS (
  SELECT date, CASE WHEN p = date THEN p WHEN p IS NULL THEN n WHEN n IS NULL THEN p
                    WHEN date_diff('day', p, date) < date_diff('day', date, n) THEN p ELSE n END AS src
  FROM nearest
),
rates AS (
  SELECT s.date, substr(upper(q.ticker), 4, 3) AS currency, max(q.close) AS rate
  FROM source s JOIN valid_q q ON q.quote_date = s.src GROUP BY ALL
  UNION ALL SELECT date, 'EUR', 1.0 FROM source WHERE src IS NOT NULL
),
-- MS: the best labelled table on the fund's page, one record per value column
ms_tables AS (
  SELECT c.date, c.fund_code, c.fund, c.account, c.entity, r.file_id, r.page_no, r.table_no, r.row_no, r.cells
  FROM chosen c JOIN sheet_rows r USING (file_id)
  WHERE c.bank_code = 'MS' AND r.page_no = c.table_page AND r.cells IS NOT NULL
),
ms_stats AS (
  SELECT file_id, page_no, table_no, count(*) AS n, max(len(cells)) AS width,
         lower(string_agg(array_to_string(list_transform(cells, lambda x: coalesce(x, '')), ' '), ' ' ORDER BY row_no)) AS flat
  FROM ms_tables GROUP BY ALL
),
ms_scored AS (
  SELECT *, (CASE WHEN contains(flat, 'customer balances') THEN 1 ELSE 0 END
            + CASE WHEN contains(flat, 'upfront amount rec / (pay)') THEN 1 ELSE 0 END
            + CASE WHEN contains(flat, 'net mtm') THEN 1 ELSE 0 END) AS score
  FROM ms_stats WHERE width >= 2 AND n < 25
),
ms_best AS (
  SELECT file_id, arg_max(table_no, (score, -table_no)) AS table_no, max(score) AS score
  FROM ms_scored WHERE score > 0 GROUP BY ALL
),
ms_labels AS (
  SELECT t.*, trim(t.cells[1]) AS label FROM ms_tables t JOIN ms_best b USING (file_id, table_no)
),
ms_pick AS (
  SELECT date, fund_code, fund, account, entity, file_id,
         arg_min(cells, row_no) FILTER (WHERE label = 'Customer Balances') AS cb,
         arg_min(cells, row_no) FILTER (WHERE label = 'Upfront Amount Rec / (Pay)') AS up,
         arg_min(cells, row_no) FILTER (WHERE label = 'Net MTM') AS mtm,
         max(len(cells)) AS width
  FROM ms_labels GROUP BY ALL
),
ms_raw AS (
  SELECT p.*, k AS col_no, cb[k + 1] AS cb_raw, up[k + 1] AS up_raw, mtm[k + 1] AS mtm_raw
  FROM ms_pick p, range(1, greatest(p.width, 2)) r(k)
),
ms_vals AS (
  SELECT *, list_transform([cb_raw, up_raw, mtm_raw], lambda v:
      CASE WHEN v IS NULL OR trim(v) IN ('', '-', '–', '—') THEN NULL
           ELSE (CASE WHEN starts_with(trim(v), '(') AND ends_with(trim(v), ')') THEN -1 ELSE 1 END)
                * TRY_CAST(nullif(regexp_extract(replace(CASE WHEN starts_with(trim(v), '(') AND ends_with(trim(v), ')')
                                                            THEN trim(substr(trim(v), 2, length(trim(v)) - 2)) ELSE trim(v) END,
                                                       ',', ''), '[-+]?\d+(?:\.\d+)?', 0), '') AS DOUBLE) END) AS v
  FROM ms_raw
),
ms AS (
  SELECT fund, coalesce(account, '000000000') AS account, date, entity AS bank, 'EUR' AS currency,
         v[1] AS total, v[2] AS im, v[3] AS vm, coalesce(v[2], 0) + coalesce(v[3], 0) AS requirement,
         v[1] + coalesce(v[2], 0) + coalesce(v[3], 0) AS net_excess
  FROM ms_vals WHERE v[1] IS NOT NULL OR v[2] IS NOT NULL OR v[3] IS NOT NULL
),
-- GS: labelled lines of page 1
gs_pages AS (
  SELECT c.date, c.fund_code, c.fund, c.account, c.entity, p.file_id,
         list_filter(list_transform(regexp_split_to_array(any_value(p.text), '\r\n|\r|\n'),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                     lambda x: x <> '' AND NOT regexp_full_match(x, '[┌┐└┘╞╡═╬─│]+')) AS lines
  FROM chosen c JOIN page_texts p USING (file_id) WHERE c.bank_code = 'GS' AND p.page_no = 1 GROUP BY ALL
),
gs_lines AS (
  SELECT *, generate_subscripts(lines, 1) AS i FROM gs_pages
),
gs_norm AS (
  SELECT *, regexp_replace(lines[i], '\s+', ' ', 'g') AS ln, regexp_replace(lines[i + 1], '\s+', ' ', 'g') AS nxt,
         len(lines) AS n FROM gs_lines
),
gs_hits AS (
  SELECT file_id,
         arg_min(coalesce(nullif(regexp_extract(ln, '(?i)^Reference ccy\s*:?\s*(.+?)\s*$', 1), ''),
                          CASE WHEN lower(ln) = 'reference ccy' AND i < n THEN nxt END), i)
           FILTER (WHERE regexp_extract(ln, '(?i)^Reference ccy\s*:?\s*(.+?)\s*$', 1) <> ''
                   OR (lower(ln) = 'reference ccy' AND i < n)) AS ccy,
         arg_min(coalesce(nullif(regexp_extract(ln, '(?i)^Total Collateral\s*:?\s*(.+?)\s*$', 1), ''),
                          CASE WHEN lower(ln) = 'total collateral' AND i < n THEN nxt END), i)
           FILTER (WHERE regexp_extract(ln, '(?i)^Total Collateral\s*:?\s*(.+?)\s*$', 1) <> ''
                   OR (lower(ln) = 'total collateral' AND i < n)) AS tc,
         arg_min(coalesce(nullif(regexp_extract(ln, '(?i)^CP Initial Margin\s*:?\s*(.+?)\s*$', 1), ''),
                          CASE WHEN lower(ln) = 'cp initial margin' AND i < n THEN nxt END), i)
           FILTER (WHERE regexp_extract(ln, '(?i)^CP Initial Margin\s*:?\s*(.+?)\s*$', 1) <> ''
                   OR (lower(ln) = 'cp initial margin' AND i < n)) AS cim,
         arg_min(coalesce(nullif(regexp_extract(ln, '(?i)^Exposure \(VM\)\s*:?\s*(.+?)\s*$', 1), ''),
                          CASE WHEN lower(ln) = 'exposure (vm)' AND i < n THEN nxt END), i)
           FILTER (WHERE regexp_extract(ln, '(?i)^Exposure \(VM\)\s*:?\s*(.+?)\s*$', 1) <> ''
                   OR (lower(ln) = 'exposure (vm)' AND i < n)) AS evm
  FROM gs_norm GROUP BY ALL
),
gs_parsed AS (
  SELECT g.date, g.fund, g.account, g.entity, h.ccy,
         list_transform([h.tc, h.cim, h.evm], lambda v:
           CASE WHEN v IS NULL OR trim(v) IN ('', '-', '–', '—') THEN NULL
                ELSE (CASE WHEN starts_with(trim(v), '(') AND ends_with(trim(v), ')') THEN -1 ELSE 1 END)
                     * TRY_CAST(nullif(regexp_extract(replace(CASE WHEN starts_with(trim(v), '(') AND ends_with(trim(v), ')')
                                                                 THEN trim(substr(trim(v), 2, length(trim(v)) - 2)) ELSE trim(v) END,
                                                            ',', ''), '[-+]?\d+(?:\.\d+)?', 0), '') AS DOUBLE) END) AS v
  FROM gs_pages g LEFT JOIN gs_hits h USING (file_id)
),
gs_conv AS (
  SELECT p.*, CASE WHEN ccy IS NULL OR ccy = '' OR upper(ccy) = 'EUR' THEN 1.0 ELSE nullif(r.rate, 0) END AS rate
  FROM gs_parsed p LEFT JOIN rates r ON r.date = p.date AND r.currency = upper(p.ccy)
),
gs AS (
  SELECT fund, coalesce(account, '000000000') AS account, date, entity AS bank, ccy AS currency,
         v[1] / rate AS total, -(v[2] / rate) AS im, -(v[3] / rate) AS vm,
         -(v[2] / rate) + -(v[3] / rate) AS requirement, v[1] / rate + (-(v[2] / rate) + -(v[3] / rate)) AS net_excess
  FROM gs_conv WHERE v[1] / rate IS NOT NULL AND v[2] / rate IS NOT NULL AND v[3] / rate IS NOT NULL
),
-- SAXO: every CSV line, in the account currency
csv_lines AS (
  SELECT c.fund, c.date, list_transform(string_split(regexp_replace(b.body, '^\x{FEFF}', ''), chr(10)),
                                        lambda x: rtrim(x, chr(13))) AS lines
  FROM chosen c JOIN csv_bodies b USING (file_id) WHERE c.bank_code = 'SAXO'
),
csv_rows AS (
  SELECT fund, date, list_transform(string_split(lines[1], ';'), lambda x: trim(x)) AS hdr, string_split(l, ';') AS v
  FROM (SELECT fund, date, lines, unnest(lines[2:]) AS l FROM csv_lines) WHERE trim(l) <> ''
),
saxo AS (
  SELECT fund, v[list_position(hdr, 'Account')] AS account, date, 'Saxo Bank' AS bank,
         v[list_position(hdr, 'AccountCurrency')] AS currency,
         TRY_CAST(nullif(trim(v[list_position(hdr, 'TotalEquity')]), '') AS DOUBLE) AS total, 0.0 AS im,
         TRY_CAST(nullif(trim(v[list_position(hdr, 'ValueDateCashBalance')]), '') AS DOUBLE)
           - TRY_CAST(nullif(trim(v[list_position(hdr, 'TotalEquity')]), '') AS DOUBLE) AS vm
  FROM csv_rows
),
saxo_out AS (SELECT fund, account, date, bank, currency, total, im, vm, im + vm AS requirement, total + (im + vm) AS net_excess FROM saxo),
-- UBS: the first Netted row, by position
ubs_marker AS (
  SELECT c.date, c.fund, r.file_id, arg_min(r.cells, r.row_no) AS cells
  FROM chosen c JOIN sheet_rows r USING (file_id)
  WHERE c.bank_code = 'UBS' AND r.cells IS NOT NULL AND contains(r.cells[1], 'Netted') GROUP BY ALL
),
ubs_vals AS (
  SELECT date, fund, list_filter(cells[2:], lambda x: x IS NOT NULL) AS v FROM ubs_marker
),
ubs_conv AS (
  SELECT u.date, u.fund, u.v[1] AS currency,
         CASE WHEN u.v[1] IS NULL OR u.v[1] = '' OR upper(u.v[1]) = 'EUR' THEN 1.0 ELSE nullif(r.rate, 0) END AS rate,
         TRY_CAST(trim(u.v[2]) AS DOUBLE) AS mtm, TRY_CAST(trim(u.v[3]) AS DOUBLE) AS cim,
         TRY_CAST(trim(u.v[4]) AS DOUBLE) AS treq, TRY_CAST(trim(u.v[5]) AS DOUBLE) AS held,
         TRY_CAST(trim(u.v[7]) AS DOUBLE) AS net
  FROM ubs_vals u LEFT JOIN rates r ON r.date = u.date AND r.currency = upper(u.v[1])
),
ubs AS (
  SELECT fund, 'CASH-EUR' AS account, date, 'UBS AG' AS bank, currency, held / rate AS total, -(cim / rate) AS im,
         -(mtm / rate) AS vm, -(treq / rate) AS requirement, -(net / rate) AS net_excess
  FROM ubs_conv
  WHERE held / rate IS NOT NULL AND cim / rate IS NOT NULL AND mtm / rate IS NOT NULL
    AND treq / rate IS NOT NULL AND net / rate IS NOT NULL
),
-- EDB: converted amounts summed per description
edb_grid AS (
  SELECT c.date, c.fund_code, c.fund, r.file_id, r.row_no, r.cells FROM chosen c JOIN sheet_rows r USING (file_id)
  WHERE c.bank_code = 'EDB' AND r.cells IS NOT NULL
),
edb_hdr AS (SELECT file_id, list_transform(arg_min(cells, row_no), lambda x: trim(x)) AS hdr FROM edb_grid WHERE row_no = 0 GROUP BY ALL),
edb_rows AS (
  SELECT g.date, g.fund_code, g.fund, g.file_id, g.row_no,
         g.cells[list_position(h.hdr, 'TYPE')] AS typ, g.cells[list_position(h.hdr, 'DESCRIPTION')] AS descr,
         g.cells[list_position(h.hdr, 'ACCOUNT')] AS acct, g.cells[list_position(h.hdr, 'CURRENCY')] AS cur,
         TRY_CAST(trim(g.cells[list_position(h.hdr, 'AMOUNT')]) AS DOUBLE) AS amt
  FROM edb_grid g JOIN edb_hdr h USING (file_id) WHERE g.row_no > 0
),
edb_allowed AS (
  SELECT e.*, CASE WHEN cur IS NULL OR cur = '' OR upper(cur) = 'EUR' THEN amt ELSE amt / nullif(r.rate, 0) END AS eur
  FROM edb_rows e LEFT JOIN rates r ON r.date = e.date AND r.currency = upper(e.cur)
  WHERE typ IN ('CURRENT', 'COLLATERAL') AND descr IN ('COLLATERAL BALANCE', 'INITIAL MARGIN', 'VARIATION MARGIN')
),
edb_sums AS (
  SELECT date, fund_code, fund, file_id,
         coalesce(round_even(sum(eur) FILTER (WHERE descr = 'COLLATERAL BALANCE'), 3), 0) AS s1,
         coalesce(round_even(sum(eur) FILTER (WHERE descr = 'INITIAL MARGIN'), 3), 0) AS s2,
         count(*) FILTER (WHERE eur IS NULL) AS bad, arg_min(acct, row_no) AS account
  FROM edb_allowed GROUP BY ALL
),
edb AS (
  SELECT fund, account, date, 'EDB' AS bank, 'EUR' AS currency, s1 AS total, -s2 AS im, 0.0 AS vm,
         -s2 AS requirement, s1 - s2 AS net_excess
  FROM edb_sums WHERE bad = 0
),
all_rows AS (
  SELECT * FROM ms UNION ALL SELECT * FROM gs UNION ALL SELECT * FROM saxo_out
  UNION ALL SELECT * FROM ubs UNION ALL SELECT * FROM edb
)
SELECT DISTINCT fund, account, date, bank, currency, total + 0.0 AS total, im + 0.0 AS im, vm + 0.0 AS vm,
       requirement + 0.0 AS requirement, net_excess + 0.0 AS net_excess
FROM all_rows
"""


# Reference SQL (DuckDB, tables as views): the file chosen for every expected statement of both
# kinds over the quote span, manifest first (not UBS), else the bank's own file tests.
STATEMENT_FILE_RESOLVE_SQL = r"""
WITH span AS (SELECT min(quote_date) AS a, max(quote_date) AS b FROM fx_quotes),
days AS (
  SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
),
funds AS (SELECT fund_code, min(fund_name) AS fund FROM bank_accounts GROUP BY ALL),
accts AS (SELECT bank_code, fund_code, min(account) AS account FROM bank_accounts GROUP BY ALL),
kinds AS (SELECT unnest(['cash', 'collateral']) AS kind),
st AS (
  SELECT d.date, p.fund_code, p.bank_code, k.kind, f.fund, a.account
  FROM days d, (SELECT DISTINCT fund_code, bank_code FROM bank_accounts) p, kinds k
  LEFT JOIN funds f ON f.fund_code = p.fund_code
  LEFT JOIN accts a ON a.bank_code = p.bank_code AND a.fund_code = p.fund_code
),
manifest_first AS (
  SELECT date, bank_code, fund_code, kind, arg_min(filename, (written_at, filename)) AS filename
  FROM file_manifest GROUP BY ALL
),
by_name AS (SELECT bank_code, filename, min(file_id) AS file_id FROM statement_files GROUP BY ALL),
cached AS (
  SELECT s.date, s.fund_code, s.bank_code, s.kind, b.file_id, m.filename FROM st s
  JOIN manifest_first m ON m.date = s.date AND m.bank_code = s.bank_code AND m.fund_code = s.fund_code
                       AND m.kind = s.kind
  JOIN by_name b ON b.bank_code = s.bank_code AND b.filename = m.filename
  WHERE s.bank_code <> 'UBS'
),
top_cells AS (SELECT file_id, cells[1] AS c0 FROM sheet_rows WHERE row_no IN (0, 1)),
first_sheets AS (SELECT DISTINCT file_id, sheet_name FROM sheet_rows WHERE row_no = 0 AND sheet_name IS NOT NULL),
cands AS (
  SELECT s.date, s.fund_code, s.bank_code, s.kind, f.file_id, f.filename FROM st s
  JOIN statement_files f ON f.bank_code = s.bank_code
  WHERE (s.bank_code = 'MS' AND contains(f.filename, strftime(s.date, '%Y%m%d')) AND contains(f.filename, s.account)
         AND contains(f.filename, CASE WHEN s.kind = 'cash' THEN 'CashActivity' ELSE 'MarginSummary' END))
     OR (s.bank_code = 'GS' AND contains(f.filename, strftime(s.date, '%d_%b_%Y'))
         AND contains(f.filename, split_part(upper(trim(s.fund)), ' ', 1))
         AND CASE WHEN s.kind = 'cash'
                  THEN starts_with(f.filename, 'CASH_POSITIONS')
                       AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx')
                  ELSE starts_with(f.filename, 'COLLATERAL_STATEMENT') AND lower(f.filename) LIKE '%pdf' END)
     OR (s.bank_code = 'SAXO' AND contains(f.filename, strftime(s.date, '%d-%m-%Y'))
         AND contains(f.filename, 'AccountStatement') AND contains(f.filename, s.account))
     OR (s.bank_code = 'EDB' AND contains(f.filename, strftime(s.date, '%Y%m%d'))
         AND contains(f.filename, replace(regexp_replace(trim(s.fund), '\s+', ' ', 'g'), ' ', '_')))
     OR (s.bank_code = 'UBS' AND s.kind = 'cash' AND contains(f.filename, 'Holdings') AND contains(f.filename, s.account)
         AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx')
         AND EXISTS (SELECT 1 FROM top_cells u WHERE u.file_id = f.file_id
                     AND starts_with(u.c0, strftime(s.date, '%b ') || CAST(day(s.date) AS VARCHAR) || strftime(s.date, ', %Y'))))
     OR (s.bank_code = 'UBS' AND s.kind = 'collateral' AND contains(f.filename, 'Collateral')
         AND contains(f.filename, s.account) AND (lower(f.filename) LIKE '%xls' OR lower(f.filename) LIKE '%xlsx')
         AND EXISTS (SELECT 1 FROM first_sheets h WHERE h.file_id = f.file_id
                     AND ends_with(h.sheet_name, strftime(s.date, '%Y%m%d'))))
),
discovered AS (
  SELECT date, fund_code, bank_code, kind, arg_min(file_id, (filename, file_id)) AS file_id,
         min(filename) AS filename
  FROM cands
  WHERE (date, fund_code, bank_code, kind) NOT IN (SELECT (date, fund_code, bank_code, kind) FROM cached)
  GROUP BY ALL
)
SELECT date, fund_code, bank_code, kind, file_id, filename, 'manifest' AS source FROM cached
UNION ALL
SELECT date, fund_code, bank_code, kind, file_id, filename, 'discovery' AS source FROM discovered
"""
