"""Shared plan helpers: materializing small tables, ordinals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import new_run_dir

# Write options that make local files without a checksum file beside each; other file systems ignore them.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written
    files, not from the raw inputs), and Spark knows the size of the result in
    bytes when it decides whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def null_safe_keys(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition equal on every column, nulls equal to nulls."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def ordinal_within(df: DataFrame, keys: list[str], order: str, out: str, bucket_rows: int = 4096,
                   ties: list[str] | None = None) -> DataFrame:
    """0-based position of each row within its ``keys`` group, by ``order`` (a number).

    A group may be very large, so the position is computed in two levels:
    rows are cut into buckets of consecutive ``order`` values, a partial
    aggregation counts each bucket, a window over the (small) bucket counts
    gives each bucket's offset, and a window over one bucket numbers its
    rows.  No task ever holds more than one bucket of a group.
    Rows equal in ``order`` are numbered by the columns ``ties``, or in any order without them.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, F.floor(F.col(order) / F.lit(bucket_rows)))
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__off"))
    w_row = Window.partitionBy(*keys, b).orderBy(order, *(ties or []))
    return (
        with_bucket.join(offsets, [*keys, b], "inner")
        .withColumn(out, (F.col("__off") + F.row_number().over(w_row) - 1).cast("int"))
        .drop(b, "__off")
    )


def balanced_partitions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows by the output partition keys before a partitioned write.

    The rebalance hint lets adaptive execution split a key holding a large
    share of the rows over several tasks (and files) and merge small keys,
    so a hot key never lands in one task and small keys do not scatter into
    many tiny files.
    """
    return df.hint("rebalance", *keys)


def append_folders(df: DataFrame, keys: list[str], path: str, order: list[str] | None = None,
                   together: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, which has a folder for each value of ``keys``; files are sorted by ``order``.

    Making a file takes longer than writing a few rows to it.  So the folders of a
    small table are dealt over all cores too, where Spark would merge them into one task.
    ``together`` names the first of ``keys`` if it has many values: a task then writes all
    folders below one of them, which are moved into the table as a whole, not one by one.
    On a local disk, no checksum file is made beside each file: that took most of the time
    for a small one.
    """
    conf, smallest = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    former = conf.get(smallest)
    rows = balanced_partitions(df, together or keys)
    if order:
        rows = rows.sortWithinPartitions(*keys, *order)
    conf.set(smallest, "1k")
    try:
        rows.write.options(**PLAIN_LOCAL_FILES).mode("append").partitionBy(*keys).parquet(path)
    finally:
        conf.set(smallest, former)


def union_all(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Union by column name in the given column order."""
    out = None
    for f in frames:
        f = f.select(*columns)
        out = f if out is None else out.unionByName(f)
    return out
