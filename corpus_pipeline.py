"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, root) that works on everything the
stage before it kept.  ``root`` holds the other tables, such as the benchmark.
All stages but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import decontaminate, jaccard_join, mixture_packing, quality_rules, secret_scan
from ledgerloom.operators.common import materialize
from ledgerloom.session import prepare


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the weakly supervised quality rules accept."""
    prepare(spark)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return jaccard_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of ``<root>/benchmark.parquet``."""
    prepare(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    prepare(spark)
    return secret_scan.mask_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all tokens in training sequences that keep the mixture of sources."""
    prepare(spark)
    return mixture_packing.packed_pieces(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
