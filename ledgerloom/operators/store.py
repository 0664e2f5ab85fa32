"""Tables that change together.

A run writes its rows to any number of tables and is committed last, by one row
in the list of runs.  Readers see the rows of committed runs alone, so they find
all that a run wrote or nothing of it.  What a stopped run leaves behind never
counts, and nothing stored is ever rewritten.

Many runs leave many small files.  ``compact`` writes a table's rows again as
few files and commits them as a run that replaces the former ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerloom.operators.common import read_if_written
from ledgerloom.session import arrival_sequence

RUNS = "run long, name string, replaces array<long>"
# Compacted files hold about this much.
FILE_BYTES = 128 << 20


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.made: set[tuple[str, int]] = set()  # (table, run) of the folders that this object made

    def runs(self, name: str | None = None) -> DataFrame:
        """(run): the committed runs; with the ``name`` of a table, those that its compactions have not replaced."""
        found = read_if_written(self.spark, f"{self.path}/runs", RUNS)
        if found is None:
            return self.spark.createDataFrame([], "run long")
        replaced = found.where(F.col("name") == name).select(F.explode("replaces").alias("run"))
        return found.select("run").distinct().join(replaced, "run", "left_anti")

    def is_empty(self) -> bool:
        return self.runs().isEmpty()

    def read(self, name: str, schema: StructType, file: str | None = None) -> DataFrame:
        """Committed rows of a table, each with its ``run``, and its file (path and size) in the column ``file``."""
        whole = StructType([*schema.fields]).add("run", LongType())
        more = {file: F.struct("_metadata.file_path", "_metadata.file_size")} if file else {}
        # The runs are listed before the files: a compaction in between then shows the former files, not none.
        runs, rows = self.runs(name), read_if_written(self.spark, f"{self.path}/{name}", whole)
        if rows is None:
            return self.spark.createDataFrame([], whole).withColumns({c: F.lit(None).cast("struct<file_path: string, file_size: long>") for c in more})
        return rows.withColumns(more).join(runs, "run", "left_semi").select(*whole.names, *more)

    def write(self, name: str, rows: DataFrame, run: int) -> None:
        """Add rows that count once ``run`` is committed."""
        self._note_new_folder(name, run)
        rows.withColumn("run", F.lit(run).cast("long")).write.mode("append").partitionBy("run").parquet(f"{self.path}/{name}")

    def commit(self, run: int, name: str | None = None, replaces: list[int] | None = None) -> None:
        """Let a run count; in the table ``name`` it takes the place of the runs ``replaces``."""
        row = self.spark.range(1).select(
            F.lit(run).cast("long").alias("run"), F.lit(name).cast("string").alias("name"),
            F.array(*[F.lit(r) for r in replaces or []]).cast("array<long>").alias("replaces"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")

    def compact(self, name: str, schema: StructType, groups: list[Column]) -> bool:
        """Write a table's rows again with each group of equal ``groups`` in one file; False if that is already so.

        Groups of more than ``FILE_BYTES`` fill several files.  Runs that are
        committed meanwhile stay as they are; two compactions of a table must not
        overlap.  The replaced files stay for readers that began before (``remove_replaced``).
        """
        stored = self.read(name, schema, file="__file")
        sizes = stored.groupBy("run", "__file.file_path").agg(F.count(F.lit(1)).alias("n"), F.max("__file.file_size").alias("bytes"))
        # One row for each run since the last compaction.
        found = sizes.groupBy("run").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).collect()
        old = sorted(r["run"] for r in found)
        if not old or (len(old) == 1 and self._is_compaction(name, old[0])):
            return False
        total, per_row = sum(r["bytes"] for r in found), sum(r["bytes"] for r in found) / sum(r["n"] for r in found)
        keys = [f"__group{i}" for i in range(len(groups))]
        rows = stored.join(self.spark.createDataFrame([(r,) for r in old], "run long"), "run", "left_semi").select(
            *schema.names, *[g.alias(k) for g, k in zip(groups, keys)])
        large = rows.groupBy(F.struct(*keys).alias("__large")).agg(
            F.ceil(F.count(F.lit(1)) * per_row / FILE_BYTES).alias("__files")).where("__files > 1")
        piece = F.pmod(F.xxhash64(*schema.names), F.coalesce("__files", F.lit(1)))
        placed = rows.join(large, F.struct(*keys).eqNullSafe(F.col("__large")), "left").withColumn("__piece", piece)
        run = arrival_sequence()
        self._note_new_folder(name, run)
        placed.repartition(math.ceil(total / FILE_BYTES), *keys, "__piece").sortWithinPartitions(*keys, "__piece").select(
            *schema.names).write.parquet(self._folder(name, run))
        self.commit(run, name, old)
        return True

    def remove_replaced(self, name: str) -> None:
        """Remove the files of a table that a compaction replaced, as far as this object wrote them.

        Readers that began before the compaction must have ended.
        """
        counting = {r["run"] for r in self.runs(name).collect()}
        replaced = {r["run"] for r in self.runs().collect()} - counting
        for table, run in sorted(self.made):
            if table == name and run in replaced:
                self._on_file_system(self._folder(name, run), lambda fs, path: fs.delete(path, True))
                self.made.remove((table, run))

    def _folder(self, name: str, run: int) -> str:
        return f"{self.path}/{name}/run={run}"

    def _on_file_system(self, path: str, action):
        """Apply ``action`` to the file system that holds ``path``, which may be remote, and the path."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return action(at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at)

    def _note_new_folder(self, name: str, run: int) -> None:
        if not self._on_file_system(self._folder(name, run), lambda fs, path: fs.exists(path)):
            self.made.add((name, run))

    def _is_compaction(self, name: str, run: int) -> bool:
        return not self.spark.read.schema(RUNS).parquet(f"{self.path}/runs").where((F.col("run") == run) & (F.col("name") == name)).isEmpty()
