"""Cash ledger as a stream: statement files arrive, affected statements are re-derived.

Kept as tables under the run folder:

* ``seen``    -- every statement file that has arrived (the file catalog so far);
* ``choices`` -- per statement, the file chosen at each micro-batch that touched it;
* ``rows``    -- the ledger rows each choice produced, tagged with its epoch; statements
  that read a file alike share them, and ``fund_code`` lists their funds.

A micro-batch finds the expected statements that a new file could serve,
re-resolves just those against all files seen so far (so a late file or a
re-sent copy is judged exactly as the batch job would judge it), and
appends their choices and rows with the batch epoch.  The result keeps, per
statement, only the rows of its latest choice, each distinct row once.  A
replayed epoch rewrites identical rows, which the distinct read absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import config
from ledgerloom.operators import banks, discovery
from ledgerloom.operators.common import materialize
from ledgerloom.plans import ledger as L
from ledgerloom.schemas import INPUT_SCHEMAS, LEDGERS, ledger_columns
from ledgerloom.sources.tables import Tables

KEY = ["date", "fund_code", "bank_code", "kind"]


class _SeenTables(Tables):
    """Input tables with ``statement_files`` replaced by the files seen so far."""

    def __init__(self, spark: SparkSession, root: str, seen_path: str):
        super().__init__(spark, root)
        self._seen = seen_path

    def __getattr__(self, name: str) -> DataFrame:
        if name == "statement_files":
            return self.spark.read.schema(INPUT_SCHEMAS["statement_files"]).parquet(self._seen)
        return super().__getattr__(name)


def _affected(t: Tables, new_files: DataFrame, start, end, kind: str) -> DataFrame:
    """Expected statements that one of the new files could serve (by name, header, sheet or manifest)."""
    exp = L.expected(t, start, end, (kind,))
    by_name = discovery.match_by_name(exp, new_files, t.bank_accounts).select(*KEY)
    ubs = (discovery.match_by_header_date(exp, new_files, t.sheet_rows, t.bank_accounts) if kind == config.CASH
           else discovery.match_by_sheet_name(exp, new_files, t.sheet_rows, t.bank_accounts))
    ubs = ubs.select("date", "fund_code", F.lit("UBS").alias("bank_code"), F.lit(kind).alias("kind"))
    cached = discovery.manifest_resolve(exp, t.file_manifest, new_files).where(F.col("file_id").isNotNull()).select(*KEY)
    return by_name.unionByName(ubs).unionByName(cached).distinct()


def start(spark: SparkSession, root: str, files_dir: str, out: str, kind: str = config.CASH,
          start_date=None, end_date=None, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream over statement-file arrivals in ``files_dir``; other inputs come from ``root``."""
    base = Tables(spark, root)
    s, e = L.default_range(base, start_date, end_date)
    files = (
        spark.readStream.schema(INPUT_SCHEMAS["statement_files"]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(files_dir)
    )

    def process(batch: DataFrame, epoch: int) -> None:
        ss = batch.sparkSession
        seen_path = f"{out}/seen"
        t = _SeenTables(ss, root, seen_path)
        try:
            seen = t.statement_files
            fresh = batch.join(seen.select("file_id"), "file_id", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            fresh = batch
        fresh.write.mode("append").parquet(seen_path)
        affected = materialize(_affected(t, batch, s, e, kind), "affected")
        res = discovery.resolve_files(affected, t.statement_files, t.sheet_rows, t.file_manifest, t.bank_accounts)
        st = materialize(discovery.enrich(res, t.bank_accounts), "statements")
        rates = L.rate_table(t, st)
        rows, failed = L.extract(t, kind, banks.read_together(st), rates)
        accepted = rows.join(failed, KEY, "left_anti")
        affected.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{out}/choices")
        accepted.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{out}/rows")

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, out: str, kind: str = config.CASH) -> DataFrame:
    """Distinct ledger rows of each statement's latest choice."""
    try:
        choices = spark.read.parquet(f"{out}/choices")
        rows = spark.read.parquet(f"{out}/rows")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], LEDGERS[kind])
        raise
    latest = choices.groupBy(*KEY).agg(F.max("epoch").alias("epoch"))
    read = rows.select(*KEY, "epoch", F.col("fund_code").alias("codes")).distinct()
    current = L.of_each_fund(read).join(latest, [*KEY, "epoch"], "left_semi").select(
        *[F.col("codes").alias(c) if c == "fund_code" else c for c in KEY], "epoch").distinct()
    return rows.join(current, [*KEY, "epoch"], "left_semi").select(*ledger_columns(kind)).distinct()

