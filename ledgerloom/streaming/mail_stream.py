"""Mail ingest as a stream: exported pages arrive as files, routed messages are archived.

Each micro-batch flattens its pages, de-duplicates messages, routes them
and appends to the archive only the (mailbox, message_id) keys it does not
hold yet.  The archive itself is the de-duplication state, so there is no
unbounded streaming state, re-exported pages never add a second row, late
messages for an earlier day are still added, and a replayed micro-batch
after a restart appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.common import append_folders
from ledgerloom.plans import ingest
from ledgerloom.schemas import INPUT_SCHEMAS

ARCHIVE_SCHEMA = ("counterparty string, day date, mailbox string, message_id string, subject string, "
                  "sender string, received_at timestamp")


def _existing(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("mailbox", "message_id")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], "mailbox string, message_id string")
        raise


def start(spark: SparkSession, pages_dir: str, attachments: DataFrame, rules: DataFrame, archive_path: str,
          checkpoint_path: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream over page files in ``pages_dir``; returns the running query."""
    pages = (
        spark.readStream.schema(INPUT_SCHEMAS["mail_pages"]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(pages_dir)
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        routed = ingest.archive_rows(ingest.routed_messages(batch, attachments, rules))
        fresh = routed.join(_existing(batch.sparkSession, archive_path), ["mailbox", "message_id"], "left_anti")
        append_folders(fresh, ["counterparty", "day"], archive_path)

    writer = pages.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive: one row per routed (mailbox, message_id)."""
    return ingest.read_archive(spark, archive_path)
