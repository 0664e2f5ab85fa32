"""Ledger history: stored as Parquet partitioned by fund_code and month.

The history is append-only: a run computes the rows of its batch that are
not already stored (whole rows, nulls equal) and appends just those, with
an arrival sequence.  So a rerun, or a restart after a stop part-way,
appends nothing twice, and no path is ever overwritten while it is read.
The anti join carries ``month`` as a plain equality key, which lets Spark
prune history partitions to the months the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date_literal
from ledgerloom.operators.common import append_folders, materialize, null_safe_keys, read_if_written
from ledgerloom.schemas import history_schema, ledger_columns

PARTITIONS = ["fund_code", "month"]


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def read_history(spark: SparkSession, path: str, kind: str, fund_code: str | None = None) -> DataFrame:
    """Stored rows of a history (optionally one fund), with the declared types.

    A path that does not exist reads as an empty table; any other failure
    (an unreadable history) is raised, never treated as empty.
    """
    schema = history_schema(kind)
    df = _stored(spark, path, kind)
    if df is None:
        return spark.createDataFrame([], schema)
    if fund_code is not None:
        df = df.where(F.col("fund_code") == fund_code)
    return df


def _replacements(path: str) -> str:
    return f"{path.rstrip('/')}-replaced"


def _stored(spark: SparkSession, path: str, kind: str) -> DataFrame | None:
    """The stored rows that count at ``path``: of a replaced fund, those of its last replacement and later."""
    rows = read_if_written(spark, path, history_schema(kind))
    replaced = read_if_written(spark, _replacements(path), "fund_code string, since long")
    if rows is None or replaced is None:
        return rows
    since = replaced.groupBy("fund_code").agg(F.max("since").alias("since"))
    current = F.col("since").isNull() | (F.col("batch_seq") >= F.col("since"))
    return rows.join(since, "fund_code", "left").where(current).select(*rows.columns)


def write_history(rows: DataFrame, path: str, kind: str, batch_seq: int) -> None:
    """Append rows (ledger columns plus ``fund_code``) to the history at ``path``."""
    out = rows.select(
        *ledger_columns(kind), F.lit(batch_seq).cast("long").alias("batch_seq"), "fund_code",
        month_of(F.col("date")).alias("month"),
    )
    append_folders(out, PARTITIONS, path, together=["fund_code"])


def replace_history(rows: DataFrame, path: str, kind: str, batch_seq: int) -> None:
    """Write rows sorted by date as the whole history of their funds.

    What was stored for these funds before stays on disk but no longer counts,
    months that the new rows lack included.  The note that says so is written
    last; after a stop in between, running again gives the right history.
    """
    out = rows.select(
        *ledger_columns(kind), F.lit(batch_seq).cast("long").alias("batch_seq"), "fund_code",
        month_of(F.col("date")).alias("month"),
    )
    append_folders(out, PARTITIONS, path, ["date"], together=["fund_code"])
    rows.select("fund_code").distinct().withColumn("since", F.lit(batch_seq).cast("long")).write.mode("append").parquet(
        _replacements(path))


def new_rows(batch: DataFrame, history: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Batch rows with no equal history row (all ``columns`` compared, nulls and NaN equal).

    Repeats inside the batch survive.  ``keys`` are extra plain-equality
    columns present on both sides (such as the partition columns).
    """
    h = history.select(*(keys or []), *columns).alias("h")
    b = batch.alias("b")
    cond = null_safe_keys(b, h, columns)
    for k in keys or []:
        cond = cond & (b[k] == h[k])
    return b.join(h, cond, "left_anti")


def merge(history: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct row of history and batch once (a restated value stays a second row)."""
    return history.select(*columns).unionByName(batch.select(*columns)).distinct()


def distinct_ledger_rows(batch: DataFrame, cols: list[str], fund_codes: DataFrame | None = None) -> DataFrame:
    """Each distinct row of ``cols`` once, with the smallest ``fund_code`` that gave it.

    A row is its ledger columns: funds sharing a full name can give equal
    rows, which are stored once, under the smallest fund code.  With
    ``fund_codes`` (a small table of every code, such as the bank accounts)
    each code is ranked once and the rows keep the smallest rank: an
    integer minimum is a hash aggregation with map-side combining, where a
    minimum over text would sort every row.  When ``fund_codes`` lists
    every code of the batch (as the bank accounts do for the daily ledger,
    whose statements come from them) the result equals the plain minimum;
    a code missing from it keeps its rows apart, so no row is lost.
    """
    if fund_codes is None:
        return batch.groupBy(*cols).agg(F.min("fund_code").alias("fund_code"))
    # Fund codes are a dimension (one per fund), so ranking the distinct codes in
    # one ordered window is bounded.
    ranks = fund_codes.select("fund_code").distinct().select(
        "fund_code", F.dense_rank().over(Window.orderBy("fund_code")).alias("__rank")
    )
    ranks = materialize(ranks, "fund-code-ranks")
    ranked = batch.join(ranks, "fund_code", "left").select(
        *cols, "__rank", F.when(F.col("__rank").isNull(), F.col("fund_code")).alias("__unranked")
    )
    best = ranked.groupBy(*cols, "__unranked").agg(F.min("__rank").alias("__rank"))
    named = best.join(ranks.withColumnRenamed("fund_code", "__code"), "__rank", "left")
    return named.select(*cols, F.coalesce("__unranked", "__code").alias("fund_code"))


def append_new(spark: SparkSession, batch: DataFrame, path: str, kind: str, batch_seq: int,
               fund_codes: DataFrame | None = None) -> DataFrame:
    """Append the distinct batch rows not already stored, then return the full history.

    ``batch`` carries the ledger columns and ``fund_code``; ``fund_codes``
    (optional, see ``distinct_ledger_rows``) lists every fund code.
    """
    return append_distinct(spark, distinct_ledger_rows(batch, ledger_columns(kind), fund_codes), path, kind, batch_seq)


def append_distinct(spark: SparkSession, rows: DataFrame, path: str, kind: str, batch_seq: int) -> DataFrame:
    """Append those of ``rows`` (without repeats) that are not already stored, then return the full history.

    When nothing is stored yet, every row is new and no comparison with the
    history is planned.
    """
    cols = ledger_columns(kind)
    stored = _stored(spark, path, kind)
    if stored is not None:
        rows = new_rows(rows.withColumn("month", month_of(F.col("date"))), stored, cols, keys=["month"]).drop("month")
    write_history(rows, path, kind, batch_seq)
    return read_history(spark, path, kind).select(*cols)


def slice_history(df: DataFrame, start=None, end=None, today: dt.date | str | None = None) -> DataFrame:
    """Rows with start <= date <= end; a missing bound means ``today``; null dates dropped."""
    t = as_date_literal(today if today is not None else dt.date.today())
    s = as_date_literal(start) if start is not None else t
    e = as_date_literal(end) if end is not None else t
    return df.where(F.col("date").isNotNull() & (F.col("date") >= s) & (F.col("date") <= e))


def coverage(histories: dict[str, DataFrame], funds: list[str] | DataFrame, start, end) -> DataFrame:
    """Per fund and kind: rows in [start, end], covered = rows > 0, and whether all pairs are.

    ``funds`` is a list of full fund names or a DataFrame with a ``fund``
    column.  Output: (fund, kind, rows, covered, all_covered).
    """
    s, e = as_date_literal(start), as_date_literal(end)
    counts = None
    for kind, h in histories.items():
        c = h.where((F.col("date") >= s) & (F.col("date") <= e)).groupBy("fund").agg(
            F.count(F.lit(1)).alias("rows")
        ).withColumn("kind", F.lit(kind))
        counts = c if counts is None else counts.unionByName(c)
    if isinstance(funds, DataFrame):
        fund_df = funds.select("fund").distinct()
    else:
        spark = counts.sparkSession
        fund_df = spark.createDataFrame([(f,) for f in funds], "fund string")
    pairs = fund_df.select("fund", F.explode(F.array(*[F.lit(k) for k in histories])).alias("kind"))
    out = pairs.join(counts, ["fund", "kind"], "left").select(
        "fund", "kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    ).withColumn("covered", F.col("rows") > 0)
    return out.withColumn("all_covered", F.min(F.col("covered").cast("int")).over(Window.partitionBy()) == 1)
