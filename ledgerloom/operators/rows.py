"""Cell grids and CSV bodies: headers, blank rows, markers, tables and labels.

Rows of one sheet or PDF table are identified by ``(file_id, page_no,
table_no, row_no)``.  Nothing here uses a window over a whole file: headers,
markers and label rows are found by partial aggregations keyed by file (or
table) and joined back, so one very large file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.functions.amounts import as_double, parse_amount, strip
from ledgerloom.functions.text import field_name, kept_lines, label_value
from ledgerloom.operators.common import ordinal_within

TABLE_KEY = ["file_id", "page_no", "table_no"]


def is_blank_row(cells: Column) -> Column:
    """True when the cells are null or every cell is null or only whitespace."""
    return cells.isNull() | F.forall(cells, lambda x: x.isNull() | (strip(x) == ""))


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop decoding-error rows and rows whose every cell is empty."""
    return rows.where(~is_blank_row(F.col("cells")))


def has_null_cell(cells: Column) -> Column:
    return F.exists(cells, lambda x: x.isNull())


def field(cells: str, header: str, name: str) -> Column:
    """The cell under the header named ``name``, or null.

    ``header`` holds the trimmed header names (as ``file_headers`` gives
    them), so a row only searches a short array of names.
    """
    pos = F.array_position(F.col(header), name)
    return F.get(F.col(cells), (pos - 1).cast("int"))


def file_headers(rows: DataFrame, header_rule: Column) -> DataFrame:
    """Per file: the first row passing ``header_rule`` as (file_id, header_row, header).

    ``header_rule`` is a boolean expression over a row; the earliest passing
    row of each file wins.  A partial aggregation, so it is skew-safe.  The
    header names are trimmed here, once per file, not on every data row.
    """
    first = F.min(F.struct(F.col("row_no").alias("r"), F.col("cells").alias("h")))
    return (
        rows.where(header_rule).groupBy("file_id").agg(first.alias("__h"))
        .select("file_id", F.col("__h.r").alias("header_row"),
                F.transform(F.col("__h.h"), lambda h: strip(h)).alias("header"))
    )


def header_rule_for(layout: Column) -> Column:
    """Header row per layout: GS cash row 9; MS cash and EDB row 0; UBS cash the
    first row after row 0 whose cells are all non-null."""
    r = F.col("row_no")
    complete = F.col("cells").isNotNull() & ~has_null_cell(F.col("cells"))
    return (
        F.when(layout == "gs_cash", r == config.GS_CASH_HEADER_ROW)
        .when(layout.isin("ms_cash", "edb"), r == 0)
        .when(layout == "ubs_cash", (r > 0) & complete)
        .otherwise(F.lit(False))
    )


def file_layout(bank_code: Column, filename: Column) -> Column:
    """Workbook layout of a statement file, from its bank folder and name."""
    return (
        F.when((bank_code == "GS") & filename.startswith(config.KIND_TOKENS[("GS", "cash")]), "gs_cash")
        .when((bank_code == "MS") & filename.contains(config.KIND_TOKENS[("MS", "cash")]), "ms_cash")
        .when(bank_code == "EDB", "edb")
        .when((bank_code == "UBS") & filename.contains(config.KIND_TOKENS[("UBS", "cash")]), "ubs_cash")
    )


def promote_header(rows: DataFrame, layout_col: str = "layout") -> DataFrame:
    """Rows after each file's header row, with its trimmed header names attached as ``header``.

    ``rows`` carries file_id, row_no, cells and a layout column.  The
    header table has one row per file; adaptive execution broadcasts it
    when its measured size is small and otherwise joins on file_id (with
    skew splitting).
    """
    headers = file_headers(rows, header_rule_for(F.col(layout_col)))
    return rows.join(headers, "file_id", "inner").where(F.col("row_no") > F.col("header_row"))


def header_pairs(promoted: DataFrame) -> DataFrame:
    """(file_id, row_no, name, value): one pair per header cell position."""
    z = F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("value"))
    return promoted.select("file_id", "row_no", F.explode(z).alias("p")).select(
        "file_id", "row_no", F.col("p.name").alias("name"), F.col("p.value").alias("value")
    ).where(F.col("name").isNotNull())


def edb_allowed(type_col: Column, desc_col: Column, kind: str) -> Column:
    types, descriptions = config.EDB_ALLOWED[kind]
    return type_col.isin(*types) & desc_col.isin(*descriptions)


# ------------------------------------------------------------------ CSV bodies

CSV_AMOUNTS = ["balance", "total_equity", "value_date_cash_balance", "account_funding"]


def scan_csv_bodies(bodies: DataFrame) -> DataFrame:
    """Semicolon CSV bodies to typed rows: the four amounts are doubles (empty or unparseable text is null)."""
    return csv_body_texts(bodies).withColumns({c: as_double(c) for c in CSV_AMOUNTS})


def csv_body_texts(bodies: DataFrame) -> DataFrame:
    """Semicolon CSV bodies to rows of texts as written, binding values by header name.

    The first line is the header; a byte-order mark and trailing carriage
    returns are removed; empty data lines are skipped; row_no counts the
    kept data lines from 0.
    """
    body = F.regexp_replace(F.col("body"), "^﻿", "")
    lines = F.transform(F.split(body, "\n"), lambda x: F.regexp_replace(x, "\r+$", ""))
    header = F.transform(F.split(F.get(lines, 0), ";"), lambda h: strip(h))
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: strip(x) != "")
    exploded = bodies.select("file_id", header.alias("__header"), F.posexplode(data).alias("row_no", "__line"))
    vals = F.split(F.col("__line"), ";")

    def get(name: str) -> Column:
        return F.get(vals, (F.array_position(F.col("__header"), name) - 1).cast("int"))

    return exploded.select(
        "file_id",
        F.col("row_no").cast("int").alias("row_no"),
        get("Account").alias("account"),
        get("AccountCurrency").alias("account_currency"),
        get("Balance").alias("balance"),
        get("TotalEquity").alias("total_equity"),
        get("ValueDateCashBalance").alias("value_date_cash_balance"),
        get("AccountFunding").alias("account_funding"),
    )


# ------------------------------------------------------------ UBS marker rows

def marker_rows(rows: DataFrame) -> DataFrame:
    """Per file: the first row whose first cell contains the marker, mapped by position.

    The non-null cells after the first map, in order, to currency,
    mtm_value, client_initial_margin, total_requirement, collateral_held,
    collateral_pledged (text) and net_excess_deficit; a null cell shifts the
    later fields.  Failed numeric casts are null.
    """
    hit = F.get(F.col("cells"), 0).contains(config.UBS_MARKER)
    first = F.min(F.when(hit, F.struct(F.col("row_no").alias("r"), F.col("cells").alias("c"))))
    marker = rows.groupBy("file_id").agg(first.alias("__m")).where(F.col("__m").isNotNull())
    c = F.col("__m.c")
    values = F.filter(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda x: x.isNotNull())
    out = {}
    for i, name in enumerate(config.UBS_MARKER_FIELDS):
        v = F.get(values, i)
        out[name] = v if name in ("currency", "collateral_pledged") else as_double(v)
    return marker.select("file_id", *[col.alias(name) for name, col in out.items()])


# ---------------------------------------------------------------- PDF tables

def table_stats(tables: DataFrame) -> DataFrame:
    """Per table: number of rows and width (widest row)."""
    return tables.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("cells")).alias("width")
    )


def best_tables(tables: DataFrame, labels: tuple[str, ...] = tuple(l for l, _ in config.MS_TABLE_LABELS)) -> DataFrame:
    """Per file: the candidate table mentioning the most target labels.

    Candidates have at least 2 columns and fewer than 25 rows.  The score is
    the number of labels (lower-cased) contained in the lower-cased,
    space-joined cells of the table.  The highest positive score wins; ties
    go to the smallest table_no.  Output: (file_id, page_no, table_no, score).
    Candidate tables are small by definition, so joining their text is bounded.
    """
    stats = table_stats(tables).where(
        (F.col("width") >= config.MS_TABLE_MIN_COLUMNS) & (F.col("n_rows") < config.MS_TABLE_MAX_ROWS)
    )
    cand = tables.join(stats.select(*TABLE_KEY), TABLE_KEY, "left_semi")
    row_text = F.array_join(F.transform("cells", lambda x: F.coalesce(x, F.lit(""))), " ")
    texts = cand.groupBy(*TABLE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("row_no", row_text.alias("t")))).alias("__rows")
    )
    flat = F.lower(F.array_join(F.transform("__rows", lambda x: x["t"]), " "))
    score = sum(F.when(flat.contains(l.lower()), 1).otherwise(0) for l in labels)
    scored = texts.select(*TABLE_KEY, score.cast("int").alias("score")).where("score > 0")
    best = F.max(F.struct(F.col("score"), (-F.col("table_no")).alias("neg_table"), F.col("page_no")))
    return scored.groupBy("file_id").agg(best.alias("b")).select(
        "file_id", F.col("b.page_no").alias("page_no"), (-F.col("b.neg_table")).alias("table_no"), F.col("b.score").alias("score")
    )


def dedupe_labels(tables: DataFrame) -> DataFrame:
    """Column 0 of each table as unique labels, in row order.

    base = trimmed cell, or ``col`` when null or blank; the n-th repeat of a
    base within the table is ``base`` for n = 0, else ``base_n``.
    """
    base = F.coalesce(F.nullif(strip(F.get(F.col("cells"), 0)), F.lit("")), F.lit("col"))
    based = tables.select(*TABLE_KEY, "row_no", base.alias("base"))
    numbered = ordinal_within(based, [*TABLE_KEY, "base"], "row_no", "n")
    label = F.when(F.col("n") == 0, F.col("base")).otherwise(F.concat_ws("_", "base", F.col("n").cast("string")))
    return numbered.select(*TABLE_KEY, "row_no", label.alias("label"))


def transpose_tables(tables: DataFrame, labels=config.MS_TABLE_LABELS) -> DataFrame:
    """One record per table and value column (col_no >= 1) with the target labels as fields.

    A target matches only its exact (trimmed) label, first occurrence by
    row_no; values are parsed as accounting amounts; records whose targets
    are all null are dropped.  Output: (file_id, page_no, table_no, col_no, <fields>).
    """
    lbl = strip(F.get(F.col("cells"), 0))
    aggs = [
        F.min_by(F.when(lbl == text, F.col("cells")), F.when(lbl == text, F.col("row_no"))).alias(name)
        for text, name in labels
    ]
    aggs.append(F.max(F.size("cells")).alias("__width"))
    rows = tables.groupBy(*TABLE_KEY).agg(*aggs)
    cols = F.sequence(F.lit(1), F.greatest(F.col("__width") - 1, F.lit(1)))
    records = rows.where(F.col("__width") >= 2).select(*TABLE_KEY, *[n for _, n in labels], F.explode(cols).alias("col_no"))
    values = {name: parse_amount(F.get(F.col(name), F.col("col_no"))) for _, name in labels}
    out = records.select(*TABLE_KEY, F.col("col_no").cast("int").alias("col_no"), *[v.alias(k) for k, v in values.items()])
    any_value = None
    for _, name in labels:
        term = F.col(name).isNotNull()
        any_value = term if any_value is None else any_value | term
    return out.where(any_value)


# --------------------------------------------------------- GS collateral text

def text_records(page_texts: DataFrame, fields=config.GS_TEXT_FIELDS) -> DataFrame:
    """One typed record per file from the labelled lines of its first page.

    reference_ccy is text; the other fields are accounting amounts.  A
    missing label gives null.  Files without a first page get a record of
    nulls.
    """
    first = page_texts.where(F.col("page_no") == 1).select("file_id", kept_lines(F.col("text")).alias("__lines"))
    files = page_texts.select("file_id").distinct()
    cols = []
    for label, name in fields:
        v = label_value(F.col("__lines"), label)
        cols.append((v if name == "reference_ccy" else parse_amount(v)).alias(name))
    rec = first.select("file_id", *cols).dropDuplicates(["file_id"])
    return files.join(rec, "file_id", "left")


def field_names(fields) -> list[str]:
    return [field_name(label) for label, _ in fields]
