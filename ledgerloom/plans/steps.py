"""Each building block run on its own over the whole input tables.

These jobs expose the intermediate results of the consolidation (scans,
filters, routing, statement discovery, layout parsing) so that each can be
inspected and checked separately.  Every function takes (spark, root).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions import amounts as A
from ledgerloom.functions import fx
from ledgerloom.functions.dates import expand_calendar, utc_day, weekday_sequence
from ledgerloom.functions.text import kept_lines, label_value
from ledgerloom.operators import banks, discovery, history, mail
from ledgerloom.operators import rows as R
from ledgerloom.operators.common import union_all
from ledgerloom.plans import ledger as L
from ledgerloom.plans import migrate
from ledgerloom.schemas import ledger_columns
from ledgerloom.session import arrival_sequence, new_run_dir, prepare
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.workbooks import scan_workbooks


def _t(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


# -------------------------------------------------------------------- mail

def mail_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per message of every exported page, with its mailbox (repeats kept)."""
    return mail.scan_messages(_t(spark, root).mail_pages)


def attachment_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct attachment record classified, named and decoded."""
    return mail.extract_attachments(_t(spark, root).mail_attachments)


def business_days_of_mail(messages: DataFrame) -> DataFrame:
    """The weekdays between the first and last UTC receipt day: the days a daily run reads."""
    span = messages.agg(F.min(utc_day(F.col("received_at"))).alias("a"), F.max(utc_day(F.col("received_at"))).alias("b"))
    return span.select(F.explode(weekday_sequence(F.col("a"), F.col("b"))).alias("day"))


def mail_day_filter(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Messages received on the given UTC days (default: the business days of the mail), oldest first."""
    msgs = mail.scan_messages(_t(spark, root).mail_pages)
    return mail.filter_days(msgs, business_days_of_mail(msgs) if days is None else days)


def mail_has_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose attachment flag is true."""
    msgs = mail.scan_messages(_t(spark, root).mail_pages)
    return mail.filter_has_attachments(msgs).select(
        "mailbox", "message_id", "subject", "sender", "received_at", "has_attachments"
    )


def mail_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Routing inputs of every message: sender address, domain and collapsed subject."""
    msgs = mail.scan_messages(_t(spark, root).mail_pages)
    return mail.normalize_senders(msgs).select("mailbox", "message_id", "sender_email", "sender_domain", "subject_norm")


def attachment_names_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case sorted attachment names of every message."""
    t = _t(spark, root)
    return mail.attachment_names(mail.scan_messages(t.mail_pages), t.mail_attachments)


def routing_rules_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned routing rules with one subject pattern each."""
    return mail.normalize_rules(_t(spark, root).routing_rules)


def mail_route(spark: SparkSession, root: str) -> DataFrame:
    """Every message with attachments assigned to the first passing bank rule, with its score."""
    t = _t(spark, root)
    routed = mail.route(mail.scan_messages(t.mail_pages), t.mail_attachments, t.routing_rules)
    return routed.select("mailbox", "message_id", "sender_email", "subject_norm", "counterparty", "score")


def mail_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Routed messages with their bucket (bank code or UNMATCHED) and the input columns."""
    t = _t(spark, root)
    msgs = mail.scan_messages(t.mail_pages).select(
        "mailbox", "message_id", "subject", "sender", "received_at", "has_attachments"
    )
    routed = mail.route(msgs, t.mail_attachments, t.routing_rules)
    return mail.buckets(routed, msgs.columns)


# ------------------------------------------------------------------- files

def file_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """The candidate statement files of every bank folder, nothing filtered."""
    return _t(spark, root).statement_files.select("file_id", "bank_code", "filename", "received_at", "size_bytes")


def statement_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """SAXO semicolon statements as typed rows bound by header name."""
    return R.scan_csv_bodies(_t(spark, root).csv_bodies)


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet cells of every mailed workbook; a file that is no workbook gives one row with its error."""
    books = _t(spark, root).mailed_workbooks
    return scan_workbooks(books.select(F.col("workbook_id").alias("file_id"), "content")).select(
        "file_id", "sheet_name", "row_no", "cells", "error")


def _layout_rows(t: Tables) -> DataFrame:
    files = t.statement_files.select(
        "file_id", R.file_layout(F.col("bank_code"), F.col("filename")).alias("layout")
    ).where(F.col("layout").isNotNull())
    return t.sheet_rows.where(F.col("cells").isNotNull()).join(files, "file_id", "inner")


def header_promote(spark: SparkSession, root: str) -> DataFrame:
    """Header names and values of every data row of GS cash, MS cash, EDB and UBS holdings sheets."""
    t = _t(spark, root)
    return R.header_pairs(R.promote_header(_layout_rows(t)))


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet and table rows that carry a value."""
    rows = _t(spark, root).sheet_rows
    return R.drop_blank_rows(rows).select("file_id", "sheet_name", "page_no", "table_no", "row_no", "cells")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """GS cash rows with an Actual/Pending marker and UBS holding rows with every cell."""
    t = _t(spark, root)
    promoted = R.promote_header(_layout_rows(t).where(F.col("layout").isin("gs_cash", "ubs_cash")))
    keep = F.when(F.col("layout") == "gs_cash", R.field("cells", "header", "Actual/Pending").isNotNull()).otherwise(
        ~R.has_null_cell(F.col("cells"))
    )
    return promoted.where(keep).select("file_id", "row_no", "cells")


def allowlist_filter(spark: SparkSession, root: str) -> DataFrame:
    """EDB data rows allowed for each kind (exact TYPE and DESCRIPTION)."""
    t = _t(spark, root)
    promoted = R.promote_header(_layout_rows(t).where(F.col("layout") == "edb"))
    typ, desc = R.field("cells", "header", "TYPE"), R.field("cells", "header", "DESCRIPTION")
    parts = [
        promoted.where(R.edb_allowed(typ, desc, k)).select("file_id", "row_no", F.lit(k).alias("kind"),
                                                            typ.alias("type"), desc.alias("description"))
        for k in config.KINDS
    ]
    return union_all(parts, ["file_id", "row_no", "kind", "type", "description"])


def amount_columns_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null cell of MS cash sheets and MS PDF tables parsed as an accounting amount."""
    t = _t(spark, root)
    ms = t.statement_files.where(F.col("bank_code") == "MS").select("file_id")
    cells = t.sheet_rows.join(ms, "file_id", "left_semi").select(
        "file_id", "row_no", F.posexplode("cells").alias("col_no", "raw")
    ).where(F.col("raw").isNotNull())
    return cells.select("file_id", "row_no", F.col("col_no").cast("int").alias("col_no"), "raw",
                        A.parse_amount("raw").alias("amount"))


def raw_table_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every cell text typed as double, integer, boolean, date and timestamp."""
    cells = _t(spark, root).sheet_rows.select(F.explode("cells").alias("raw")).where(F.col("raw").isNotNull())
    return cells.select(
        "raw", A.cast_raw("raw", "double").alias("as_double"), A.cast_raw("raw", "bigint").alias("as_int"),
        A.cast_raw("raw", "boolean").alias("as_bool"), A.cast_raw("raw", "date").alias("as_date"),
        A.cast_raw("raw", "timestamp").alias("as_timestamp"),
    )


def marker_row_extract(spark: SparkSession, root: str) -> DataFrame:
    """The Netted summary row of every UBS collateral workbook, mapped by position."""
    t = _t(spark, root)
    files = t.statement_files.where(
        (F.col("bank_code") == "UBS") & F.col("filename").contains(config.KIND_TOKENS[("UBS", config.COLLATERAL)])
    ).select("file_id")
    return R.marker_rows(t.sheet_rows.join(files, "file_id", "left_semi").where(F.col("cells").isNotNull()))


def _ms_pdf_tables(t: Tables) -> DataFrame:
    """Rows of MS margin PDFs on their fund's configured page."""
    files = t.statement_files.where(
        (F.col("bank_code") == "MS") & F.col("filename").contains(config.KIND_TOKENS[("MS", config.COLLATERAL)])
    ).select("file_id", F.regexp_extract("filename", r"_([^_]+)_\d{8}", 1).alias("account"))
    pages = discovery.bank_accounts(t.bank_accounts).where(F.col("bank_code") == "MS").select("account", "table_page")
    files = files.join(F.broadcast(pages), "account", "inner").select("file_id", "table_page")
    return t.sheet_rows.join(files, "file_id", "inner").where(
        (F.col("page_no") == F.col("table_page")) & F.col("cells").isNotNull()
    ).select(*R.TABLE_KEY, "row_no", "cells")


def best_table_select(spark: SparkSession, root: str) -> DataFrame:
    """The winning margin table of each MS collateral file on its fund's page."""
    return R.best_tables(_ms_pdf_tables(_t(spark, root)))


def _pdf_tables(t: Tables) -> DataFrame:
    return t.sheet_rows.where(F.col("page_no").isNotNull() & F.col("cells").isNotNull()).select(
        *R.TABLE_KEY, "row_no", "cells"
    )


def table_transpose(spark: SparkSession, root: str) -> DataFrame:
    """Every PDF table as one record per value column with the margin labels as fields."""
    return R.transpose_tables(_pdf_tables(_t(spark, root)))


def labels_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Unique labels of column 0 of every PDF table."""
    return R.dedupe_labels(_pdf_tables(_t(spark, root)))


def documents_to_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, trimmed, non-border lines of every page text."""
    pages = _t(spark, root).page_texts.dropDuplicates(["file_id", "page_no"])
    return pages.select("file_id", "page_no", F.posexplode(kept_lines(F.col("text"))).alias("line_no", "line")).select(
        "file_id", "page_no", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def label_value_extract(spark: SparkSession, root: str) -> DataFrame:
    """First value of each GS statement label on every page that has one."""
    pages = _t(spark, root).page_texts.dropDuplicates(["file_id", "page_no"])
    lines = pages.select("file_id", "page_no", kept_lines(F.col("text")).alias("lines"))
    hits = F.array(*[F.struct(F.lit(label).alias("label"), label_value(F.col("lines"), label).alias("value"))
                     for label, _ in config.GS_TEXT_FIELDS])
    return lines.select("file_id", "page_no", F.explode(hits).alias("h")).select(
        "file_id", "page_no", "h.label", "h.value"
    ).where(F.col("value").isNotNull())


def text_record_extract(spark: SparkSession, root: str) -> DataFrame:
    """One typed record per PDF text file from the labelled lines of its first page."""
    return R.text_records(_t(spark, root).page_texts)


# --------------------------------------------------------------------- fx

def _all_days(quotes: DataFrame) -> DataFrame:
    span = quotes.agg(F.min("quote_date").alias("a"), F.max("quote_date").alias("b"))
    return span.select(F.explode(F.sequence("a", "b")).alias("rate_date"))


def fx_quotes_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Ticker closes as EUR rates per currency and day, with EUR at 1."""
    return fx.normalize_quotes(_t(spark, root).fx_quotes)


def fx_snapshot_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each quote day has a valid close for every requested pair."""
    return fx.snapshot_check(_t(spark, root).fx_quotes)


def fx_rates_asof(spark: SparkSession, root: str) -> DataFrame:
    """Rate of every calendar day of the quote span and currency, from that day or the nearest."""
    q = _t(spark, root).fx_quotes
    return fx.rates_asof(fx.normalize_quotes(q), _all_days(q))


def fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """A full rate set for every calendar day of the quote span from the nearest complete day."""
    q = _t(spark, root).fx_quotes
    return fx.daily_rates(q, _all_days(q))


def fx_quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays of the quote span on which a requested pair has no usable close."""
    q = _t(spark, root).fx_quotes
    span = q.agg(F.min("quote_date").alias("a"), F.max("quote_date").alias("b"))
    grid = span.select(F.explode(weekday_sequence(F.col("a"), F.col("b"))).alias("quote_date")).select(
        "quote_date", F.explode(F.array(*[F.lit(p) for p in config.FX_PAIRS])).alias("ticker")
    )
    seen = q.where(F.col("ticker").isin(*config.FX_PAIRS)).groupBy("quote_date", "ticker").agg(
        F.count_if(F.col("close").isNotNull() & ~F.isnan("close")).alias("valid")
    )
    return grid.join(seen, ["quote_date", "ticker"], "left").where(F.coalesce("valid", F.lit(0)) == 0).select(
        "quote_date", "ticker", F.when(F.col("valid").isNull(), "missing").otherwise("nan").alias("reason")
    )


# ------------------------------------------------------------- statements

def expected_statements(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every weekday x (fund, bank) x kind of the range (default: the quote span)."""
    t = _t(spark, root)
    s, e = L.default_range(t, start, end)
    return L.expected(t, s, e)


def fund_enrich(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Fund full name, account and entity for (fund_code, bank_code) rows (default: the account rows)."""
    t = _t(spark, root)
    keys = t.bank_accounts.select("fund_code", "bank_code") if keys is None else keys
    return discovery.enrich(keys, t.bank_accounts).select("fund_code", "bank_code", "fund", "account", "entity")


def _expected(t: Tables) -> DataFrame:
    s, e = L.default_range(t)
    return L.expected(t, s, e)


def file_match_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Candidate files of MS, GS, SAXO and EDB statements by the tokens of their names."""
    t = _t(spark, root)
    return discovery.match_by_name(_expected(t), t.statement_files, t.bank_accounts)


def file_match_by_header_date(spark: SparkSession, root: str) -> DataFrame:
    """UBS holdings workbooks matched to statement dates by the date in their first cells."""
    t = _t(spark, root)
    return discovery.match_by_header_date(_expected(t), t.statement_files, t.sheet_rows, t.bank_accounts)


def file_match_by_sheet_name(spark: SparkSession, root: str) -> DataFrame:
    """UBS collateral workbooks matched to statement dates by their sheet name."""
    t = _t(spark, root)
    return discovery.match_by_sheet_name(_expected(t), t.statement_files, t.sheet_rows, t.bank_accounts)


def manifest_resolve(spark: SparkSession, root: str) -> DataFrame:
    """The cached file of each expected statement that has a manifest entry (not UBS)."""
    t = _t(spark, root)
    return discovery.manifest_resolve(_expected(t), t.file_manifest, t.statement_files)


def manifest_insert(spark: SparkSession, root: str, written_at=None) -> DataFrame:
    """The manifest plus the newly discovered statement files whose key is new."""
    t = _t(spark, root)
    resolved = discovery.resolve_files(_expected(t), t.statement_files, t.sheet_rows, t.file_manifest, t.bank_accounts)
    ts = F.current_timestamp() if written_at is None else written_at
    return discovery.manifest_insert(t.file_manifest, resolved, ts)


# ------------------------------------------------------------ bank layouts

def cash_ms(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the MS statements."""
    return L.bank_rows(spark, root, "MS", config.CASH)


def cash_gs(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the GS statements."""
    return L.bank_rows(spark, root, "GS", config.CASH)


def cash_saxo(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the SAXO statements."""
    return L.bank_rows(spark, root, "SAXO", config.CASH)


def cash_edb(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the EDB statements."""
    return L.bank_rows(spark, root, "EDB", config.CASH)


def cash_ubs(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the UBS statements."""
    return L.bank_rows(spark, root, "UBS", config.CASH)


def collateral_ms(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the MS statements."""
    return L.bank_rows(spark, root, "MS", config.COLLATERAL)


def collateral_gs(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the GS statements."""
    return L.bank_rows(spark, root, "GS", config.COLLATERAL)


def collateral_saxo(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the SAXO statements."""
    return L.bank_rows(spark, root, "SAXO", config.COLLATERAL)


def collateral_ubs(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the UBS statements."""
    return L.bank_rows(spark, root, "UBS", config.COLLATERAL)


def collateral_edb(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the EDB statements."""
    return L.bank_rows(spark, root, "EDB", config.COLLATERAL)


def union_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """All banks' cash rows stacked by name in the cash ledger order (repeats kept)."""
    t = _t(spark, root)
    s, e = L.default_range(t)
    batch = L.statement_batch(t, config.CASH, s, e)
    return batch.rows.select(*ledger_columns(config.CASH))


# ------------------------------------------------------------------ history

def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """SAXO CSV text columns cast to a typed target schema, missing columns as typed nulls."""
    t = _t(spark, root)
    text = R.csv_body_texts(t.csv_bodies)
    target = [("account", "string"), ("account_currency", "string"), ("balance", "double"), ("total_equity", "double")]
    return conform(text, target)


def conform(df: DataFrame, target: list[tuple[str, str]]) -> DataFrame:
    """Cast to a target schema: same-name columns cast (failure is null), missing ones null, target order."""
    cols = []
    for name, typ in target:
        if name in df.columns:
            cols.append(F.col(name).try_cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def history_slice(spark: SparkSession, root: str, start=None, end=None, today=None) -> DataFrame:
    """Migrated cash rows in an inclusive date range; a missing bound means today.

    By default the range runs from the first migrated date to ``today``, and
    today is the last migrated date.
    """
    t = _t(spark, root)
    rows = migrate.cash_rows(t.legacy_cash)
    if start is None or today is None:
        span = rows.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
        start = span["a"] if start is None else start
        today = span["b"] if today is None else today
    return history.slice_history(rows, start, end, today)


def history_new_rows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Rows of the cash batch of the range that the migrated cash history does not hold."""
    t = _t(spark, root)
    s, e = L.default_range(t, start, end)
    batch = L.statement_batch(t, config.CASH, s, e).shared
    cols = ledger_columns(config.CASH)
    new = history.new_rows(batch.select("fund_code", *cols), migrate.cash_rows(t.legacy_cash), cols)
    return L.of_each_fund(new).select(*cols)


def history_merge(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Migrated cash history and the cash batch of the range, each distinct row once.

    The batch's new rows are appended to a stored copy of the history, with an
    arrival sequence later than the history's own.
    """
    t = _t(spark, root)
    s, e = L.default_range(t, start, end)
    batch = L.distinct_rows(L.statement_batch(t, config.CASH, s, e), config.CASH)
    path = new_run_dir(spark, "history-merge")
    migrated = migrate.cash_rows(t.legacy_cash).distinct()
    history.replace_history(migrate.with_fund_code(migrated, t.bank_accounts), path, config.CASH, arrival_sequence())
    return history.append_distinct(spark, batch, path, config.CASH, arrival_sequence())


# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.
# NaN closes are recognized by their text, which also covers NaN bit patterns
# that DuckDB's isnan does not report.

FX_QUOTES_NORMALIZE_SQL = """
SELECT quote_date AS rate_date, substr(upper(ticker), 4, 3) AS currency, close AS rate
FROM fx_quotes
WHERE length(ticker) >= 6 AND upper(ticker) LIKE 'EUR%' AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
UNION ALL
SELECT DISTINCT quote_date, 'EUR', 1.0 FROM fx_quotes
"""

FX_SNAPSHOT_CHECK_SQL = """
SELECT quote_date,
       CAST(count(DISTINCT CASE WHEN ticker IN ('EURUSD=X','EURCHF=X','EURGBP=X','EURJPY=X','EURAUD=X')
                                 AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' THEN ticker END) AS INTEGER) AS valid_pairs,
       count(DISTINCT CASE WHEN ticker IN ('EURUSD=X','EURCHF=X','EURGBP=X','EURJPY=X','EURAUD=X')
                            AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' THEN ticker END) = 5 AS usable
FROM fx_quotes GROUP BY quote_date
"""

FX_QUOTE_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS quote_date
  FROM (SELECT min(quote_date) a, max(quote_date) b FROM fx_quotes) s,
       generate_series(s.a, s.b, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
), pairs AS (
  SELECT * FROM (VALUES ('EURUSD=X'), ('EURCHF=X'), ('EURGBP=X'), ('EURJPY=X'), ('EURAUD=X')) p(ticker)
), seen AS (
  SELECT quote_date, ticker, count(*) FILTER (WHERE close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%') AS valid
  FROM fx_quotes GROUP BY ALL
)
SELECT d.quote_date, p.ticker, CASE WHEN s.valid IS NULL THEN 'missing' ELSE 'nan' END AS reason
FROM days d CROSS JOIN pairs p
LEFT JOIN seen s ON s.quote_date = d.quote_date AND s.ticker = p.ticker
WHERE coalesce(s.valid, 0) = 0
"""

FILE_CATALOG_SCAN_SQL = """
SELECT file_id, bank_code, filename, received_at, size_bytes FROM statement_files
"""

EXPECTED_STATEMENTS_SQL = """
WITH span AS (SELECT min(quote_date) a, max(quote_date) b FROM fx_quotes),
days AS (
  SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
),
pairs AS (SELECT DISTINCT fund_code, bank_code FROM bank_accounts),
kinds AS (SELECT * FROM (VALUES ('cash'), ('collateral')) k(kind))
SELECT d.date, p.fund_code, p.bank_code, k.kind FROM days d, pairs p, kinds k
"""

FUND_ENRICH_SQL = """
WITH funds AS (SELECT fund_code, min(fund_name) AS fund FROM bank_accounts GROUP BY fund_code),
accts AS (
  SELECT bank_code, fund_code, arg_min(account, account) AS account, arg_min(entity, account) AS entity
  FROM bank_accounts GROUP BY bank_code, fund_code
)
SELECT k.fund_code, k.bank_code, f.fund, a.account, a.entity
FROM bank_accounts k
LEFT JOIN funds f ON f.fund_code = k.fund_code
LEFT JOIN accts a ON a.bank_code = k.bank_code AND a.fund_code = k.fund_code
"""

# Unicode White_Space as a regex character class for DuckDB, whose own \s is ASCII only.
_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DROP_BLANK_ROWS_SQL = r"""
SELECT file_id, sheet_name, page_no, table_no, row_no, cells FROM sheet_rows
WHERE cells IS NOT NULL
  AND len(list_filter(cells, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '""" + _WS_CLASS + r"""*'))) > 0
"""

STATEMENT_CSV_SCAN_SQL = r"""
WITH lines AS (
  SELECT file_id, list_transform(string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)),
                                 lambda x: regexp_replace(x, '\r+$', '')) AS l
  FROM csv_bodies
),
parts AS (
  SELECT file_id,
         list_transform(string_split(l[1], ';'), lambda h: regexp_replace(h, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g')) AS hdr,
         list_filter(l[2:], lambda x: regexp_replace(x, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g') <> '') AS data
  FROM lines
),
rows AS (
  SELECT file_id, hdr, unnest(data) AS line, generate_subscripts(data, 1) - 1 AS row_no FROM parts
),
vals AS (SELECT file_id, CAST(row_no AS INTEGER) AS row_no, hdr, string_split(line, ';') AS v FROM rows)
SELECT file_id, row_no, v[list_position(hdr, 'Account')] AS account,
       v[list_position(hdr, 'AccountCurrency')] AS account_currency,
       TRY_CAST(nullif(regexp_replace(v[list_position(hdr, 'Balance')], '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g'), '') AS DOUBLE) AS balance,
       TRY_CAST(nullif(regexp_replace(v[list_position(hdr, 'TotalEquity')], '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g'), '') AS DOUBLE) AS total_equity,
       TRY_CAST(nullif(regexp_replace(v[list_position(hdr, 'ValueDateCashBalance')], '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g'), '') AS DOUBLE) AS value_date_cash_balance,
       TRY_CAST(nullif(regexp_replace(v[list_position(hdr, 'AccountFunding')], '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g'), '') AS DOUBLE) AS account_funding
FROM vals
"""

# NaN closes are tested by their text: DuckDB's isnan does not flag the NaN values stored in these files.
FX_DAILY_RATES_SQL = """
WITH span AS (SELECT min(quote_date) AS a, max(quote_date) AS b FROM fx_quotes),
days AS (SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) g(d)),
valid_q AS (
  SELECT * FROM fx_quotes
  WHERE ticker IN ('EURUSD=X', 'EURCHF=X', 'EURGBP=X', 'EURJPY=X', 'EURAUD=X')
    AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
),
complete AS (SELECT quote_date FROM valid_q GROUP BY quote_date HAVING count(DISTINCT ticker) = 5),
nearest AS (
  SELECT d.date,
         (SELECT max(quote_date) FROM complete c WHERE c.quote_date <= d.date) AS p,
         (SELECT min(quote_date) FROM complete c WHERE c.quote_date >= d.date) AS n
  FROM days d
),
source AS (
  SELECT date, CASE WHEN p = date THEN p WHEN p IS NULL THEN n WHEN n IS NULL THEN p
                    WHEN date_diff('day', p, date) < date_diff('day', date, n) THEN p ELSE n END AS src
  FROM nearest
)
SELECT s.date AS rate_date, substr(upper(q.ticker), 4, 3) AS currency, max(q.close) AS rate, s.src AS source_date
FROM source s JOIN valid_q q ON q.quote_date = s.src
GROUP BY s.date, substr(upper(q.ticker), 4, 3), s.src
UNION ALL
SELECT date, 'EUR', 1.0, src FROM source WHERE src IS NOT NULL
"""

DOCUMENTS_TO_LINES_SQL = r"""
WITH pages AS (SELECT file_id, page_no, any_value(text) AS text FROM page_texts GROUP BY file_id, page_no),
lines AS (
  SELECT file_id, page_no,
         list_filter(list_transform(regexp_split_to_array(text, '\r\n|\r|\n'),
                                    lambda x: regexp_replace(x, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g')),
                     lambda x: x <> '' AND NOT regexp_full_match(x, '[""" + config.BOX_DRAWING_CHARS + r"""]+')) AS l
  FROM pages
)
SELECT file_id, page_no, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS line_no, unnest(l) AS line FROM lines
"""

HEADER_PROMOTE_SQL = r"""
WITH files AS (
  SELECT file_id,
         CASE WHEN bank_code = 'GS' AND starts_with(filename, 'CASH_POSITIONS') THEN 'gs_cash'
              WHEN bank_code = 'MS' AND contains(filename, 'CashActivity') THEN 'ms_cash'
              WHEN bank_code = 'EDB' THEN 'edb'
              WHEN bank_code = 'UBS' AND contains(filename, 'Holdings') THEN 'ubs_cash' END AS layout
  FROM statement_files
),
grid AS (
  SELECT r.file_id, r.row_no, r.cells, f.layout FROM sheet_rows r JOIN files f ON f.file_id = r.file_id
  WHERE f.layout IS NOT NULL AND r.cells IS NOT NULL
),
heads AS (
  SELECT file_id, min(row_no) AS header_row, arg_min(cells, row_no) AS header FROM grid
  WHERE (layout = 'gs_cash' AND row_no = 9) OR (layout IN ('ms_cash', 'edb') AND row_no = 0)
     OR (layout = 'ubs_cash' AND row_no > 0 AND len(list_filter(cells, lambda x: x IS NULL)) = 0)
  GROUP BY file_id
),
later AS (
  SELECT g.file_id, g.row_no, g.cells, h.header FROM grid g JOIN heads h ON h.file_id = g.file_id
  WHERE g.row_no > h.header_row
),
positions AS (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM later)
SELECT file_id, row_no,
       regexp_replace(header[i], '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g') AS name,
       cells[i] AS value
FROM positions WHERE header[i] IS NOT NULL
"""
