"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of that table."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessors for the input tables under one folder; ``own`` tables take the place of stored ones."""

    def __init__(self, spark: SparkSession, root: str, **own: DataFrame):
        self.spark = spark
        self.root = root
        self.__dict__.update(own)

    def replaced(self, **own: DataFrame) -> Tables:
        """The same tables with some others in their place."""
        kept = {k: v for k, v in vars(self).items() if isinstance(v, DataFrame)}
        return Tables(self.spark, self.root, **kept | own)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
