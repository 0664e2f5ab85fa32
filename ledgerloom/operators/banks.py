"""Bank layouts to ledger rows.

Every adapter takes the resolved statements of its bank and kind (one row
per statement, with fund, account, entity and the chosen ``file_id``), the
raw rows of the chosen files and the per-date rate maps, and returns:

* ``rows``   -- ledger rows tagged with the statement key, and
* ``checks`` -- the statements that the layout rejects, each with a
  ``reason`` (``config.FAILURE_REASONS``), used by the statement status and kept
  out of the ledger.

The statement table is small next to the file rows (one row per file), so
each adapter is a scan of the file rows joined to it on ``file_id``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions.amounts import as_double, parse_amount
from ledgerloom.functions.fx import convert, to_eur
from ledgerloom.operators import rows as R
from ledgerloom.schemas import ledger_columns

KEY = ["date", "fund_code", "bank_code", "kind"]
TAG = KEY + ["file_id"]


def tagged_columns(kind: str) -> list[str]:
    """Statement key, file_id, then the ledger columns (date appears once)."""
    return TAG + [c for c in ledger_columns(kind) if c not in TAG]


class Extracted(NamedTuple):
    rows: DataFrame
    checks: DataFrame


# Banks whose ledger rows take the account, entity or page from the fund's configuration, by kind.
CONFIGURED = {config.CASH: ("MS",), config.COLLATERAL: ("MS", "GS")}


def read_together(statements: DataFrame) -> DataFrame:
    """One row for all statements that read the same file alike; ``fund_code`` is the sorted list of theirs.

    Funds can share a file (GS names only the first word of a fund) and even
    their full name.  Their ledger rows are then equal, so the file is read once for all.
    """
    configured = F.lit(False)
    for kind, codes in CONFIGURED.items():
        configured = configured | ((F.col("kind") == kind) & F.col("bank_code").isin(*codes))
    own = [F.when(configured, F.col(c)).alias(c) for c in ("account", "entity", "table_page")]
    return statements.groupBy("date", "bank_code", "kind", "file_id", "fund", *own).agg(
        F.array_sort(F.collect_list("fund_code")).alias("fund_code"))


def first_readers(together: DataFrame) -> DataFrame:
    """``together`` (see ``read_together``) with ``reader``, the smallest fund code of all its statements that read a file alike.

    Their ledger rows differ in the fund's name alone, so reading the file for the statement of ``reader`` serves every fund.
    """
    alike = Window.partitionBy("date", "bank_code", "kind", "file_id", "account", "entity", "table_page")
    return together.withColumn("reader", F.min(F.get("fund_code", F.lit(0))).over(alike))


def _statements(statements: DataFrame, bank: str, kind: str) -> DataFrame:
    return statements.where((F.col("bank_code") == bank) & (F.col("kind") == kind))


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    return df.join(rates, df["date"] == rates["rate_date"], "left").drop("rate_date")


def decode_errors(sheet_rows: DataFrame) -> DataFrame:
    """file_ids whose workbook or PDF could not be decoded."""
    return sheet_rows.where(F.col("error").isNotNull()).select("file_id").distinct()


def _rejected(st: DataFrame, reason: str | Column) -> DataFrame:
    return st.select(*KEY, (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"))


def _error_checks(st: DataFrame, errors: DataFrame) -> DataFrame:
    return _rejected(st.join(errors, "file_id", "left_semi"), "decode_error")


def first_reasons(checks: DataFrame) -> DataFrame:
    """One row per rejected statement, with the first of its reasons."""
    place = F.array_position(F.array(*[F.lit(r) for r in config.FAILURE_REASONS]), F.col("reason"))
    return checks.groupBy(*KEY).agg(F.min_by("reason", place).alias("reason"))


def _cash_out(df: DataFrame, account: Column, bank: Column, type_: Column, currency: Column, amount: Column) -> DataFrame:
    staged = df.select(
        *TAG, "fund", account.alias("account"), bank.alias("bank"), currency.alias("currency"),
        type_.alias("type"), amount.alias("amount_ccy"), "rates",
    )
    amount_eur, fx_rate = convert("amount_ccy", "currency")
    return staged.withColumns({"amount_eur": amount_eur, "fx_rate": fx_rate}).select(*tagged_columns("cash"))


def _sheet(st: DataFrame, sheet_rows: DataFrame, layout: str) -> DataFrame:
    """Rows of the chosen files with their statement columns and a layout tag."""
    files = st.select("file_id").distinct()
    rows = sheet_rows.join(files, "file_id", "left_semi").where(F.col("cells").isNotNull())
    return rows.withColumn("layout", F.lit(layout))


def _promoted(st: DataFrame, sheet_rows: DataFrame, layout: str) -> DataFrame:
    return R.promote_header(_sheet(st, sheet_rows, layout)).join(st, "file_id", "inner")


# --------------------------------------------------------------------- cash

def _h(name: str) -> Column:
    return R.field("cells", "header", name)


# Workbook cash layouts, by bank: the file layout, which data rows count, and
# how each ledger column is read.  All four run as one pass over the rows of
# the chosen files (one scan for the headers, one for the data).  MS rows take
# account and bank from the statement instead.
CASH_SHEETS = {
    "MS": dict(
        layout="ms_cash",
        keep=lambda: ~R.is_blank_row(F.col("cells")),
        account=lambda: F.lit(None), bank=lambda: F.lit(None), type=lambda: F.lit(config.HELD),
        currency=lambda: _h("ccy"), amount_text=lambda: _h("quantity"),
    ),
    "GS": dict(
        layout="gs_cash",
        keep=lambda: _h("Actual/Pending").isNotNull(),
        account=lambda: _h("Account Number"), bank=lambda: _h("GS Entity"), type=lambda: _h("Post/Held"),
        currency=lambda: _h("Currency"), amount_text=lambda: _h("Quantity"),
    ),
    "EDB": dict(
        layout="edb",
        keep=lambda: R.edb_allowed(_h("TYPE"), _h("DESCRIPTION"), config.CASH),
        account=lambda: _h("ACCOUNT"), bank=lambda: F.lit(config.EDB_BANK_NAME), type=lambda: _h("DESCRIPTION"),
        currency=lambda: _h("CURRENCY"), amount_text=lambda: _h("AMOUNT"),
    ),
    "UBS": dict(
        layout="ubs_cash",
        keep=lambda: ~R.has_null_cell(F.col("cells")),
        account=lambda: _h("Cusip/ISIN"), bank=lambda: F.lit(config.UBS_BANK_NAME), type=lambda: F.lit(config.HELD),
        currency=lambda: _h("CCY (Issue)"), amount_text=lambda: _h("Quantity"),
    ),
}


def _by_bank(part: str, banks: list[str]) -> Column:
    out = None
    for b in banks:
        spec = CASH_SHEETS[b][part]
        term = F.lit(spec) if isinstance(spec, str) else spec()
        out = F.when(F.col("bank_code") == b, term) if out is None else out.when(F.col("bank_code") == b, term)
    return out


def cash_sheets(statements: DataFrame, sheet_rows: DataFrame, rates: DataFrame, errors: DataFrame,
                banks: list[str] | None = None) -> Extracted:
    """Cash rows of the workbook layouts (MS, GS, EDB, UBS) in one pass.

    MS: header row 0 (account, ccy, quantity), non-blank rows, accounting-text
    quantities, account and entity from the fund's configuration.  GS: header
    after nine banner rows, rows with an Actual/Pending marker.  EDB: allowed
    line items (exact TYPE and DESCRIPTION), one row each.  UBS: header is the
    first complete row after the top row, data rows need every cell.
    """
    banks = banks or list(CASH_SHEETS)
    st = statements.where((F.col("kind") == config.CASH) & F.col("bank_code").isin(*banks))
    files = st.select("file_id", "bank_code", _by_bank("layout", banks).alias("layout")).distinct()
    rows = sheet_rows.where(F.col("cells").isNotNull()).join(files, "file_id", "inner")
    data = R.promote_header(rows).where(F.coalesce(_by_bank("keep", banks), F.lit(False)))
    # Each cell is picked out once; the amount text is parsed in a second step, so
    # the parse reads a plain column rather than repeating the header lookup.
    picked = data.select(
        "file_id", "bank_code",
        *[_by_bank(part, banks).cast("string").alias(f"__{part}") for part in ("account", "bank", "type", "currency", "amount_text")],
    )
    amount = F.when(F.col("bank_code") == "MS", parse_amount(F.col("__amount_text"))).otherwise(
        as_double(F.col("__amount_text"))
    )
    # A file can serve many statements, so its cells are read before the statements are joined.
    read = picked.withColumn("__amount", amount).drop("__amount_text")
    found = read.join(_with_rates(st, rates), ["file_id", "bank_code"], "inner")
    from_fund = lambda own, cell: F.when(F.col("bank_code") == "MS", F.col(own)).otherwise(F.col(cell))
    out = _cash_out(found, from_fund("account", "__account"), from_fund("entity", "__bank"), F.col("__type"), F.col("__currency"), F.col("__amount"))
    return Extracted(out, _error_checks(st, errors))


def _layout_of(bank: str):
    def run(statements: DataFrame, sheet_rows: DataFrame, rates: DataFrame, errors: DataFrame) -> Extracted:
        return cash_sheets(statements, sheet_rows, rates, errors, [bank])

    run.__name__ = f"cash_{bank.lower()}"
    run.__doc__ = f"Cash rows of the {bank} workbook layout (see ``cash_sheets``)."
    return run


cash_ms = _layout_of("MS")
cash_gs = _layout_of("GS")
cash_edb = _layout_of("EDB")
cash_ubs = _layout_of("UBS")


def cash_saxo(statements: DataFrame, csv_rows: DataFrame, rates: DataFrame) -> Extracted:
    """SAXO: one cash row per account line of the CSV statement."""
    st = _statements(statements, "SAXO", config.CASH)
    data = _with_rates(csv_rows.withColumnRenamed("account", "csv_account").join(st, "file_id", "inner"), rates)
    rows = _cash_out(
        data, F.col("csv_account"), F.lit(config.SAXO_BANK_NAME), F.lit(config.HELD),
        F.col("account_currency"), F.col("balance"),
    )
    return Extracted(rows, _rejected(st.where(F.lit(False)), "decode_error"))


# --------------------------------------------------------------- collateral

def _collateral_out(df: DataFrame, account: Column, bank: Column, currency: Column, total: Column, im: Column,
                    vm: Column, requirement: Column | None = None, net: Column | None = None) -> DataFrame:
    staged = df.select(*TAG, "fund", account.alias("account"), bank.alias("bank"), currency.alias("currency"),
                       total.alias("total"), im.alias("im"), vm.alias("vm"),
                       *([requirement.alias("requirement")] if requirement is not None else []),
                       *([net.alias("net_excess")] if net is not None else []))
    if requirement is None:
        staged = staged.withColumn("requirement", F.col("im") + F.col("vm"))
    if net is None:
        staged = staged.withColumn("net_excess", F.col("total") + F.col("requirement"))
    return staged.select(*tagged_columns("collateral"))


def collateral_ms(statements: DataFrame, sheet_rows: DataFrame, errors: DataFrame) -> Extracted:
    """MS: the best labelled table on the fund's page, one row per value column, signs kept."""
    st = _statements(statements, "MS", config.COLLATERAL)
    files = st.select("file_id", "table_page").distinct()
    tables = sheet_rows.join(files, "file_id", "inner").where(
        (F.col("page_no") == F.col("table_page")) & F.col("cells").isNotNull()
    ).select(*R.TABLE_KEY, "row_no", "cells")
    best = R.best_tables(tables)
    chosen = tables.join(best.select(*R.TABLE_KEY), R.TABLE_KEY, "left_semi")
    records = R.transpose_tables(chosen).join(st, "file_id", "inner")
    req = F.coalesce(F.col("upfront_amount"), F.lit(0.0)) + F.coalesce(F.col("net_mtm"), F.lit(0.0))
    rows = _collateral_out(
        records, F.coalesce(F.col("account"), F.lit(config.DEFAULT_COLLATERAL_ACCOUNT)), F.col("entity"),
        F.lit("EUR"), F.col("customer_balances"), F.col("upfront_amount"), F.col("net_mtm"), req,
        F.col("customer_balances") + req,
    )
    no_table = _rejected(st.join(best, "file_id", "left_anti"), "no_table")
    return Extracted(rows, no_table.unionByName(_error_checks(st, errors)))


def collateral_gs(statements: DataFrame, page_texts: DataFrame, rates: DataFrame) -> Extracted:
    """GS: labelled text of the first page; converted from the reference currency, margins negated."""
    st = _statements(statements, "GS", config.COLLATERAL)
    texts = page_texts.join(st.select("file_id").distinct(), "file_id", "left_semi")
    rec = R.text_records(texts)
    data = _with_rates(st.join(rec, "file_id", "left"), rates)
    total = to_eur("total_collateral", "reference_ccy")
    im = -to_eur("cp_initial_margin", "reference_ccy")
    vm = -to_eur("exposure_vm", "reference_ccy")
    data = data.withColumns({"__t": total, "__im": im, "__vm": vm})
    ok = F.col("__t").isNotNull() & F.col("__im").isNotNull() & F.col("__vm").isNotNull()
    rows = _collateral_out(
        data.where(ok), F.coalesce(F.col("account"), F.lit(config.DEFAULT_COLLATERAL_ACCOUNT)), F.col("entity"),
        F.col("reference_ccy"), F.col("__t"), F.col("__im"), F.col("__vm"),
    )
    return Extracted(rows, _rejected(data.where(~ok), "null_operand"))


def collateral_saxo(statements: DataFrame, csv_rows: DataFrame) -> Extracted:
    """SAXO: total = equity, vm = value-date cash balance - total, in the account currency."""
    st = _statements(statements, "SAXO", config.COLLATERAL)
    data = csv_rows.withColumnRenamed("account", "csv_account").join(st, "file_id", "inner")
    rows = _collateral_out(
        data, F.col("csv_account"), F.lit(config.SAXO_BANK_NAME), F.col("account_currency"),
        F.col("total_equity"), F.lit(0.0), F.col("value_date_cash_balance") - F.col("total_equity"),
    )
    return Extracted(rows, _rejected(st.where(F.lit(False)), "decode_error"))


def collateral_ubs(statements: DataFrame, sheet_rows: DataFrame, rates: DataFrame, errors: DataFrame) -> Extracted:
    """UBS: the Netted summary row; all five reported figures converted, four negated."""
    st = _statements(statements, "UBS", config.COLLATERAL)
    marker = R.marker_rows(_sheet(st, sheet_rows, "ubs_collateral")).withColumn("marked", F.lit(True))
    data = _with_rates(st.join(marker, "file_id", "left"), rates)
    vals = {
        "__t": to_eur("collateral_held", "currency"),
        "__im": -to_eur("client_initial_margin", "currency"),
        "__vm": -to_eur("mtm_value", "currency"),
        "__rq": -to_eur("total_requirement", "currency"),
        "__ne": -to_eur("net_excess_deficit", "currency"),
    }
    data = data.withColumns(vals)
    ok = None
    for k in vals:
        term = F.col(k).isNotNull()
        ok = term if ok is None else ok & term
    rows = _collateral_out(
        data.where(ok), F.lit(config.UBS_COLLATERAL_ACCOUNT), F.lit(config.UBS_BANK_NAME), F.col("currency"),
        F.col("__t"), F.col("__im"), F.col("__vm"), F.col("__rq"), F.col("__ne"),
    )
    failed = _rejected(data.where(~ok), F.when(F.col("marked"), "null_operand").otherwise("no_marker"))
    return Extracted(rows, failed.unionByName(_error_checks(st, errors)))


def collateral_edb(statements: DataFrame, sheet_rows: DataFrame, rates: DataFrame, errors: DataFrame) -> Extracted:
    """EDB: converted amounts summed per description, rounded to 3 places half-to-even.

    total = S(collateral balance), im = -S(initial margin), vm = 0,
    requirement = im.  No allowed row, or any allowed row that cannot be
    converted, fails the statement.
    """
    st = _statements(statements, "EDB", config.COLLATERAL)
    data = _promoted(st, sheet_rows, "edb")
    desc = R.field("cells", "header", "DESCRIPTION")
    allowed = R.edb_allowed(R.field("cells", "header", "TYPE"), desc, config.COLLATERAL)
    data = _with_rates(data.where(allowed), rates).select(
        *TAG, "row_no", desc.alias("description"), R.field("cells", "header", "ACCOUNT").alias("acct"),
        R.field("cells", "header", "CURRENCY").alias("__cur"), as_double(R.field("cells", "header", "AMOUNT")).alias("__amt"),
        "rates",
    )
    data = data.withColumn("eur", to_eur(F.col("__amt"), "__cur"))

    def total_of(description: str) -> Column:
        s = F.sum(F.when(F.col("description") == description, F.col("eur")))
        return F.coalesce(F.bround(s, 3), F.lit(0.0))

    sums = data.groupBy(*TAG).agg(
        total_of(config.EDB_TOTAL_DESCRIPTION).alias("s1"),
        total_of(config.EDB_IM_DESCRIPTION).alias("s2"),
        F.count_if(F.col("eur").isNull()).alias("bad"),
        F.min_by("acct", "row_no").alias("first_account"),
    )
    sums = sums.join(st.select(*TAG, "fund"), TAG, "inner")
    ok = F.col("bad") == 0
    rows = _collateral_out(
        sums.where(ok), F.col("first_account"), F.lit(config.EDB_BANK_NAME), F.lit("EUR"), F.col("s1"),
        -F.col("s2"), F.lit(0.0), -F.col("s2"), F.col("s1") - F.col("s2"),
    )
    none_allowed = _rejected(st.join(sums.select(*TAG), TAG, "left_anti"), "no_allowed_row")
    bad = _rejected(sums.where(~ok), "unconvertible_row")
    return Extracted(rows, none_allowed.unionByName(bad).unionByName(_error_checks(st, errors)))


def without_negative_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Write negative zero as 0 (adding 0.0 leaves every other value unchanged)."""
    return df.withColumns({c: F.col(c) + F.lit(0.0) for c in columns})
