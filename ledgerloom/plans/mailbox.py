"""From mailbox to ledger: statements read straight from the workbooks attached to mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.operators import mail
from ledgerloom.operators.common import materialize
from ledgerloom.plans import ledger as L
from ledgerloom.schemas import ledger_columns
from ledgerloom.session import prepare
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.workbooks import scan_workbooks

# Banks whose statements of each kind are workbooks that mails carry.
WORKBOOK_BANKS = {config.CASH: ("MS", "GS", "EDB", "UBS"), config.COLLATERAL: ("EDB", "UBS")}


def routed_workbooks(t: Tables) -> DataFrame:
    """Each mailed workbook once in the folder of every bank to which a copy of its message is routed.

    The rules' filename test is left out: it looks at exported attachment
    records, which these workbooks lack.  ``file_id`` keeps the order of
    ``workbook_id`` but differs between folders, since each bank reads a file in
    its own layout.
    """
    rules = t.routing_rules.withColumn("filenames", F.lit(None).cast("array<string>"))
    routed = mail.route(mail.scan_messages(t.mail_pages), t.mail_attachments, rules)
    folders = routed.select(*mail.MESSAGE_KEY, F.col("counterparty").alias("bank_code")).where(
        F.col("bank_code").isin(*config.BANKS)).distinct()
    place = F.array_position(F.array(*[F.lit(b) for b in config.BANKS]), F.col("bank_code"))
    return t.mailed_workbooks.select("workbook_id", "filename", *mail.MESSAGE_KEY).join(folders, mail.MESSAGE_KEY).select(
        (F.col("workbook_id") * (len(config.BANKS) + 1) + place).alias("file_id"), "workbook_id", "bank_code", "filename")


def mailbox_tables(spark: SparkSession, root: str) -> Tables:
    """The input tables with the mailed workbooks as the only statement files, and no earlier file choices."""
    t = Tables(spark, root)
    files = materialize(routed_workbooks(t), "mailed-files")
    sheets = materialize(scan_workbooks(t.mailed_workbooks.select(F.col("workbook_id").alias("file_id"), "content")), "mailed-sheets")
    cells = files.select("file_id", "workbook_id").join(sheets.withColumnRenamed("file_id", "workbook_id"), "workbook_id")
    return Tables(spark, root, statement_files=files, sheet_rows=cells.drop("workbook_id"),
                  file_manifest=t.file_manifest.where(F.lit(False)))


def mailbox_ledger(spark: SparkSession, root: str, kind: str, start=None, end=None) -> DataFrame:
    """Ledger rows of ``kind`` in the workbooks that routed mails carry (repeats kept).

    A workbook that is unrouted, unreadable or not chosen gives no row.
    """
    prepare(spark)
    t = mailbox_tables(spark, root)
    start, end = L.default_range(t, start, end)
    run = L.resolve_run(t, start, end, (kind,), WORKBOOK_BANKS[kind])
    return L.statement_batch(t, kind, start, end, run).rows.select(*ledger_columns(kind))


def mailbox_cash_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Cash ledger rows of the workbooks attached to routed mails."""
    return mailbox_ledger(spark, root, config.CASH)


def mailbox_collateral_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Collateral ledger rows of the EDB and UBS workbooks attached to routed mails."""
    return mailbox_ledger(spark, root, config.COLLATERAL)


def unreadable_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Mailed files that could not be read as workbooks, with the bank folder they lie in and the error."""
    prepare(spark)
    t = mailbox_tables(spark, root)
    errors = t.sheet_rows.where(F.col("error").isNotNull()).select("file_id", "error")
    return t.statement_files.join(errors, "file_id").select("workbook_id", "bank_code", "filename", "error")
