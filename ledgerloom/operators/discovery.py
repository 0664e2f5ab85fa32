"""Statements: which should exist, and which file serves each.

A statement is ``(date, fund_code, bank_code, kind)``.  File tests that the
banks' conventions define as "the name contains the date" are turned into
equi-joins: every candidate date token is extracted from each name and
parsed.  "The name contains the account" becomes one as well: names are cut into
all pieces that are as long as some fund's token at that bank (``files_of_funds``).
So no statement is ever compared with files of another fund or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions.amounts import collapse_spaces
from ledgerloom.functions.dates import as_date_literal, weekday_sequence

KEY = ["date", "fund_code", "bank_code", "kind"]


# -------------------------------------------------------------- dimensions

def fund_names(accounts: DataFrame) -> DataFrame:
    """(fund_code, fund): the full fund name of each code."""
    return accounts.groupBy("fund_code").agg(F.min("fund_name").alias("fund"))


def bank_accounts(accounts: DataFrame) -> DataFrame:
    """(bank_code, fund_code, account, entity, table_page): the smallest account of a fund at a bank."""
    first = F.min(F.struct("account", "entity", "table_page"))
    return accounts.groupBy("bank_code", "fund_code").agg(first.alias("a")).select(
        "bank_code", "fund_code", F.col("a.account").alias("account"), F.col("a.entity").alias("entity"),
        F.col("a.table_page").alias("table_page"),
    )


def enrich(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add fund (full name; null for unknown codes), account, entity and table_page."""
    return keys.join(fund_names(accounts), "fund_code", "left").join(bank_accounts(accounts), ["bank_code", "fund_code"], "left")


# ---------------------------------------------------- expected statements

def join_expected(expected: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``expected`` with the rows of ``found`` that have the same ``keys``.

    Nearly all expected statements can lack a file.  So they are streamed past a
    hash table of what was found; a sort would keep them all in a task's memory.
    """
    return expected.join(found.hint("shuffle_hash"), keys)


def expected_statements(accounts: DataFrame, start, end, kinds=config.KINDS) -> DataFrame:
    """Every weekday of [start, end] for every (fund_code, bank_code) in the accounts and every kind.

    Generated with ``explode`` over each (fund, bank) row, not a join.  A
    reversed range gives nothing.
    """
    s, e = as_date_literal(start), as_date_literal(end)
    # A few pairs give very many statements, so the pairs are dealt over all cores first.
    pairs = accounts.select("fund_code", "bank_code").distinct().repartition(accounts.sparkSession.sparkContext.defaultParallelism)
    return pairs.select(
        F.explode(weekday_sequence(s, e)).alias("date"),
        "fund_code",
        "bank_code",
        F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"),
    )


def data_span(quotes: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last quoted day: the default range of the daily jobs."""
    row = quotes.agg(F.min("quote_date").alias("a"), F.max("quote_date").alias("b")).first()
    return row["a"], row["b"]


# ------------------------------------------------------------- name tests

def _ext_is(filename: Column, *exts: str) -> Column:
    low = F.lower(filename)
    cond = None
    for e in exts:
        term = low.endswith(e)
        cond = term if cond is None else cond | term
    return cond


def _name_tokens(files: DataFrame) -> DataFrame:
    """(file_id, bank_code, filename, token_date): every date the name could carry in its bank's layout."""
    parts = []
    for bank, layout in config.NAME_DATE_LAYOUTS.items():
        toks = F.regexp_extract_all(F.col("filename"), F.lit(config.NAME_DATE_TOKENS[layout]), 1)
        parts.append(
            files.where(F.col("bank_code") == bank)
            .select("file_id", "bank_code", "filename", F.explode(F.array_distinct(toks)).alias("tok"))
            .select("file_id", "bank_code", "filename", F.try_to_date("tok", layout).alias("token_date"))
            .where(F.col("token_date").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fund_tokens(accounts: DataFrame) -> DataFrame:
    """(bank_code, fund_code, token): the text that names a fund in its files at a bank.

    GS uses the first word of the upper-cased fund name, EDB the whole name with
    underscores, and the other banks the account.
    """
    pairs = enrich(accounts.select("fund_code", "bank_code").distinct(), accounts)
    token = (
        F.when(F.col("bank_code") == "GS", F.get(F.split(F.trim(F.upper("fund")), " "), 0))
        .when(F.col("bank_code") == "EDB", F.regexp_replace(collapse_spaces(F.col("fund")), " ", "_"))
        .otherwise(F.col("account"))
    )
    return pairs.select("bank_code", "fund_code", token.alias("token")).where(F.col("token").isNotNull())


def files_of_tokens(files: DataFrame, tokens: DataFrame) -> DataFrame:
    """``files`` with every ``token`` of their bank that their name contains.

    A name gives one row for each distinct piece of it that is as long as a
    token of its bank, and the pieces join the tokens by equality.  So the
    work grows with the files, not with funds times files.  The list of files is
    short for its many pieces and may be read by one task, so it is dealt over all
    cores first.
    """
    lengths = tokens.groupBy("bank_code").agg(F.collect_set(F.length("token")).alias("lengths"))
    name = F.col("filename")

    def pieces(size: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(name) - size + 1))
        return F.transform(starts, lambda at: name.substr(at, size))

    dealt = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "file_id")
    cut = dealt.join(lengths, "bank_code").withColumn("token", F.explode(F.array_distinct(F.flatten(F.transform("lengths", pieces)))))
    return cut.join(tokens.select("bank_code", "token").distinct(), ["bank_code", "token"]).select(*files.columns, "token")


def files_of_funds(files: DataFrame, tokens: DataFrame) -> DataFrame:
    """``files`` with the ``fund_code`` of every fund whose token their name contains."""
    return files_of_tokens(files, tokens).join(tokens, ["bank_code", "token"]).select(*files.columns, "fund_code")


def name_test(bank: Column, kind: Column, date: Column, filename: Column) -> Column:
    """The date and kind tests of MS, GS, SAXO and EDB file names (case-sensitive except extensions)."""
    def has_date(layout: str) -> Column:
        return filename.contains(F.date_format(date, layout))

    ms = has_date("yyyyMMdd") & F.when(kind == config.CASH, filename.contains(config.KIND_TOKENS[("MS", config.CASH)])).otherwise(
        filename.contains(config.KIND_TOKENS[("MS", config.COLLATERAL)]))
    gs = has_date("dd_MMM_yyyy") & F.when(
        kind == config.CASH,
        filename.startswith(config.KIND_TOKENS[("GS", config.CASH)]) & _ext_is(filename, "xls", "xlsx"),
    ).otherwise(filename.startswith(config.KIND_TOKENS[("GS", config.COLLATERAL)]) & _ext_is(filename, "pdf"))
    saxo = has_date("dd-MM-yyyy") & filename.contains(config.KIND_TOKENS[("SAXO", config.CASH)])
    return (
        F.when(bank == "MS", ms).when(bank == "GS", gs).when(bank == "SAXO", saxo).when(bank == "EDB", has_date("yyyyMMdd"))
        .otherwise(F.lit(False))
    )


def match_by_name(expected: DataFrame, files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Candidate files of MS, GS, SAXO and EDB statements by the tokens in their names.

    Output: (date, fund_code, bank_code, kind, file_id, filename).
    """
    dated = files_of_funds(_name_tokens(files.select("file_id", "bank_code", "filename")), fund_tokens(accounts))
    pairs = join_expected(expected.select(*KEY), dated.withColumnRenamed("token_date", "date"), ["bank_code", "fund_code", "date"])
    ok = name_test(F.col("bank_code"), F.col("kind"), F.col("date"), F.col("filename"))
    return pairs.where(F.coalesce(ok, F.lit(False))).select(*KEY, "file_id", "filename").distinct()


def first_by_name(expected: DataFrame, files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Of the files that ``match_by_name`` finds for a statement, the one with the smallest name and ``file_id``.

    Many funds can share a token (the first word of their names at GS), so the
    file is chosen for each token and day before the funds are joined.
    """
    tokens = fund_tokens(accounts)
    dated = files_of_tokens(_name_tokens(files.select("file_id", "bank_code", "filename")), tokens).withColumnRenamed("token_date", "date")
    tested = dated.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in config.KINDS]))).where(
        name_test(F.col("bank_code"), F.col("kind"), F.col("date"), F.col("filename")))
    first = tested.groupBy("bank_code", "token", "date", "kind").agg(F.min(F.struct("filename", "file_id")).alias("b"))
    named = first.join(tokens, ["bank_code", "token"]).select(*KEY, "b.file_id", "b.filename")
    return join_expected(expected.select(*KEY), named, KEY)


def _ubs_files(files: DataFrame, accounts: DataFrame, token: str) -> DataFrame:
    """(file_id, filename, fund_code): workbooks of UBS whose name has ``token`` and the fund's account."""
    f = F.col("filename")
    own = files.where((F.col("bank_code") == "UBS") & f.contains(token) & _ext_is(f, "xls", "xlsx"))
    return files_of_funds(own.select("file_id", "bank_code", "filename"), fund_tokens(accounts)).drop("bank_code")


def _ubs_statements(expected: DataFrame, kind: str) -> DataFrame:
    return expected.where((F.col("bank_code") == "UBS") & (F.col("kind") == kind)).select("date", "fund_code")


def match_by_header_date(expected: DataFrame, files: DataFrame, sheet_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """UBS holdings workbooks whose row 0 or row 1 starts with the date as ``MMM d, yyyy``.

    Output: (date, fund_code, file_id, filename).
    """
    layout = config.UBS_HEADER_DATE_LAYOUT
    cand = _ubs_files(files, accounts, config.KIND_TOKENS[("UBS", config.CASH)])
    top = sheet_rows.where(F.col("row_no").isin(0, 1)).select("file_id", F.get(F.col("cells"), 0).alias("c0"))
    tok = F.regexp_extract(F.col("c0"), r"^([A-Za-z]{3} \d{1,2}, \d{4})", 1)
    dated = (
        top.join(cand, "file_id", "inner")
        .select("file_id", "filename", "fund_code", "c0", F.try_to_date(tok, layout).alias("date"))
    )
    pairs = join_expected(_ubs_statements(expected, config.CASH), dated, ["date", "fund_code"])
    return pairs.where(F.col("c0").startswith(F.date_format("date", layout))).select("date", "fund_code", "file_id", "filename").distinct()


def match_by_sheet_name(expected: DataFrame, files: DataFrame, sheet_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """UBS collateral workbooks whose first sheet's name ends with the date as ``yyyyMMdd``.

    Output: (date, fund_code, file_id, filename).
    """
    layout = config.UBS_SHEET_DATE_LAYOUT
    cand = _ubs_files(files, accounts, config.KIND_TOKENS[("UBS", config.COLLATERAL)])
    sheets = sheet_rows.where((F.col("row_no") == 0) & F.col("sheet_name").isNotNull()).select(
        "file_id", "sheet_name"
    ).distinct()
    dated = sheets.join(cand, "file_id", "inner").select(
        "file_id", "filename", "fund_code", "sheet_name", F.try_to_date(F.right("sheet_name", F.lit(8)), layout).alias("date"))
    pairs = join_expected(_ubs_statements(expected, config.COLLATERAL), dated, ["date", "fund_code"])
    return pairs.where(F.col("sheet_name").endswith(F.date_format("date", layout))).select("date", "fund_code", "file_id", "filename").distinct()


# ---------------------------------------------------------------- manifest

def manifest_resolve(expected: DataFrame, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest entries of expected statements (not UBS), exact keys; the first write wins.

    file_id is the smallest file of that bank folder with that name, null
    when none exists.  Output: (date, fund_code, bank_code, kind, filename, file_id).
    """
    st = expected.where(F.col("bank_code") != "UBS").select(*KEY)
    first = manifest.groupBy(*KEY).agg(F.min_by("filename", F.struct("written_at", "filename")).alias("filename"))
    hits = join_expected(st, first, KEY)
    by_name = files.groupBy("bank_code", "filename").agg(F.min("file_id").alias("file_id"))
    return hits.join(by_name, ["bank_code", "filename"], "left").select(*KEY, "filename", "file_id")


MANIFEST_COLUMNS = ["date", "bank_code", "fund_code", "kind", "filename", "written_at"]


def new_choices(manifest: DataFrame, resolved: DataFrame, written_at) -> DataFrame:
    """Manifest rows of the newly discovered statements whose key the manifest lacks."""
    ts = written_at if isinstance(written_at, Column) else F.lit(written_at).cast("timestamp")
    found = resolved.where(F.col("source") == "discovery").withColumn("written_at", ts).select(*MANIFEST_COLUMNS)
    return found.join(manifest.select(*KEY).distinct(), KEY, "left_anti").select(*MANIFEST_COLUMNS)


def manifest_insert(manifest: DataFrame, resolved: DataFrame, written_at) -> DataFrame:
    """The manifest plus one row per newly discovered key not already present (first write wins)."""
    return manifest.select(*MANIFEST_COLUMNS).unionByName(new_choices(manifest, resolved, written_at))


def daily_choices(expected: DataFrame, files: DataFrame, accounts: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest rows that daily runs add, each seeing only the files received by the end of its day.

    A statement gets its file on the first day on which one passes the name
    tests: the smallest filename of that day.  Later files change nothing, so
    one pass over the candidates gives the same rows as one run after another.
    """
    received = files.select("file_id", "received_at")
    open_ = match_by_name(expected.join(manifest.select(*KEY).distinct(), KEY, "left_anti"), files, accounts).join(received, "file_id")
    first = open_.groupBy(*KEY).agg(F.min(F.struct(F.to_date("received_at").alias("day"), "filename")).alias("first"))
    return first.select(*KEY, "first.filename", F.date_add("first.day", 1).cast("timestamp").alias("written_at")).select(*MANIFEST_COLUMNS)


# ------------------------------------------------------------- resolution

def resolve_files(expected: DataFrame, files: DataFrame, sheet_rows: DataFrame, manifest: DataFrame,
                  accounts: DataFrame, codes=config.BANKS) -> DataFrame:
    """One file per expected statement that has one.

    A manifest entry whose file exists wins (not for UBS); otherwise the
    smallest candidate filename, ties to the smallest file_id.  ``codes`` are
    the banks of the expected statements; sheets are read for UBS alone.
    Output: (date, fund_code, bank_code, kind, file_id, filename, source).
    """
    cached = manifest_resolve(expected, manifest, files).where(F.col("file_id").isNotNull()).select(
        *KEY, "file_id", "filename", F.lit("manifest").alias("source")
    )
    cands = first_by_name(expected, files, accounts)
    if "UBS" in codes:
        for kind, match in ((config.CASH, match_by_header_date), (config.COLLATERAL, match_by_sheet_name)):
            cands = cands.unionByName(match(expected, files, sheet_rows, accounts).select(
                "date", "fund_code", F.lit("UBS").alias("bank_code"), F.lit(kind).alias("kind"), "file_id", "filename"))
    cands = cands.join(cached.select(*KEY), KEY, "left_anti")
    best = cands.groupBy(*KEY).agg(F.min(F.struct("filename", "file_id")).alias("b")).select(
        *KEY, F.col("b.file_id").alias("file_id"), F.col("b.filename").alias("filename"), F.lit("discovery").alias("source")
    )
    return cached.unionByName(best)
