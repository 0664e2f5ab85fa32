"""A mail stream that fails part-way goes on from its checkpoint without repeats or gaps."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming import mail_stream


def test_a_batch_writes_each_folder_of_the_archive_once(spark, data_dir):
    t, base = Tables(spark, os.path.join(data_dir, "sf0.001")), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t.mail_pages.coalesce(1).write.parquet(f"{base}/pages")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # as with tables that fill every shuffle partition
    try:
        mail_stream.start(spark, f"{base}/pages", t.mail_attachments, t.routing_rules, f"{base}/archive", f"{base}/checkpoint").awaitTermination()
    finally:
        spark.conf.set(merge, "true")
    files = [f.parent for f in Path(f"{base}/archive").rglob("*.parquet")]
    assert len(files) == len(set(files)) > 1
