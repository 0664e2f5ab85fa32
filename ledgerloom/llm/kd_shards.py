"""Sharding a corpus into parts of near equal bytes with a k-d tree over its metadata.

The tree starts with all rows and splits every cell at the weighted median of
its widest dimension until each leaf holds one shard's bytes.  A cell that
must hold an odd number of shards is split in that proportion.  Medians come
from histograms of all rows: every pass fixes 16 more bits of the splitting
key for all cells of a level at once, so nothing is sorted and one row for
each cell reaches the driver.

Behind its coordinate, a key holds random bits of the row.  Rows that agree in
a dimension, such as one source with a third of the corpus, can so be split
anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.common import materialize

COORDINATE_BITS = 20
RANDOM_BITS = 28
DIGIT_BITS = 16


@dataclass
class Cell:
    """A cell of the tree; a split one sends keys up to ``key`` of ``dimension`` to its first half."""

    shards: int
    first_shard: int
    dimension: str | None = None
    key: int = 0
    halves: tuple[Cell, Cell] | None = None

    def place(self, leaf) -> Column:
        """Column that evaluates ``leaf`` of the cell a row lies in."""
        if self.halves is None:
            return F.lit(leaf(self))
        low, high = self.halves
        return F.when(F.col(self.dimension) <= self.key, low.place(leaf)).otherwise(high.place(leaf))


def _keyed(rows: DataFrame, dimensions: dict[str, Column], weight: Column) -> tuple[DataFrame, list[str]]:
    """Stored table of the rows with an id, a weight and one integer key for each dimension."""
    names = [f"d{i}" for i in range(len(dimensions))]
    values = [F.xxhash64(v).bitwiseAND((1 << COORDINATE_BITS) - 1).cast("double") if kind == "string" else v.cast("double")
              for v, (_, kind) in zip(dimensions.values(), rows.select(*dimensions.values()).dtypes)]
    table = materialize(rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"),
                                    F.coalesce(weight.cast("long"), F.lit(0)).alias("weight"),
                                    F.monotonically_increasing_id().alias("id"),
                                    *[v.alias(n) for v, n in zip(values, names)]), "shard-rows")
    table = table.withColumns({n: F.when(F.isnan(n), None).otherwise(F.col(n)) for n in names})
    ends = table.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    top = (1 << COORDINATE_BITS) - 1
    spread = F.xxhash64("id").bitwiseAND((1 << RANDOM_BITS) - 1)
    keys = {}
    for n in names:
        low, high = ends[f"min_{n}"] or 0.0, ends[f"max_{n}"] or 0.0
        place = F.floor((F.col(n) - low) / (high - low) * top) if high > low else F.lit(0)
        keys[n] = F.shiftleft(F.coalesce(place.cast("long"), F.lit(0).cast("long")), RANDOM_BITS) + spread
    return table.withColumns(keys), names


def _split(table: DataFrame, names: list[str], root: Cell, cells: list[Cell]) -> None:
    """Split all ``cells`` of one level."""
    number = {id(c): i for i, c in enumerate(cells)}
    placed = table.withColumn("cell", root.place(lambda c: number.get(id(c), -1))).filter("cell >= 0")
    widths = placed.groupBy("cell").agg(F.sum("weight").alias("weight"),
                                        *[(F.max(n) - F.min(n)).alias(n) for n in names]).collect()
    seen = {r["cell"]: r for r in widths}
    goal = {}
    for i, c in enumerate(cells):
        r = seen.get(i)
        c.dimension = max(names, key=lambda n: r[n]) if r else names[0]
        goal[i] = (r["weight"] if r else 0) * (c.shards // 2) / c.shards
    pick = lambda values: F.element_at(F.array(*[F.lit(values[i]) for i in range(len(cells))]), F.col("cell") + 1)
    keyed = placed.select("cell", "weight", F.coalesce(*[F.when(pick({i: c.dimension == n for i, c in enumerate(cells)}), F.col(n)) for n in names]).alias("key"))
    fixed, before = {i: 0 for i in goal}, {i: 0 for i in goal}
    for shift in range(COORDINATE_BITS + RANDOM_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        inside = keyed.filter(F.shiftright("key", shift + DIGIT_BITS) == pick(fixed))
        digits = inside.groupBy("cell", F.shiftright("key", shift).alias("digit")).agg(F.sum("weight").alias("weight"))
        upto = F.sum("weight").over(Window.partitionBy("cell").orderBy("digit"))
        at = (digits.withColumn("upto", upto + pick(before)).filter(F.col("upto") >= pick(goal))
              .groupBy("cell").agg(F.min(F.struct("digit", "upto", "weight")).alias("at")).select("cell", "at.*"))
        for r in at.collect():
            fixed[r["cell"]], before[r["cell"]], last = r["digit"], r["upto"] - r["weight"], r["weight"]
            if shift == 0 and goal[r["cell"]] - before[r["cell"]] < last / 2:
                fixed[r["cell"]] -= 1  # the cut before this row is nearer to the goal
    for i, c in enumerate(cells):
        low = c.shards // 2
        c.key = fixed[i]
        c.halves = (Cell(low, c.first_shard), Cell(c.shards - low, c.first_shard + low))


def kd_shards(rows: DataFrame, weight: Column, dimensions: dict[str, Column], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Put every row into one of ``shards`` shards, or as many as ``target_bytes`` asks for.

    Returns the struct ``row`` of all columns, ``weight``, ``shard`` from 0 and
    ``slot``, the row's gapless place in its shard.  Dimensions are numbers or
    texts; nulls and NaN lie at the lower end.  Equal rows are separate rows.
    A row is never cut, so shards differ by the size of a few rows at most.
    """
    table, names = _keyed(rows, dimensions, weight)
    if shards is None:
        total = table.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    root = Cell(shards, 0)
    level = [root]
    while level := [c for c in level if c.shards > 1]:
        _split(table, names, root, level)
        level = [half for c in level for half in c.halves]
    placed = table.select("row", "weight", "id", root.place(lambda c: c.first_shard).cast("int").alias("shard"),
                          F.shiftright("id", 33).alias("part"))
    # Row ids count up within the parts in which the table was written, so a part is never larger than a task's share.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inner = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id"))
    return placed.withColumn("slot", inner - 1).join(offsets, ["shard", "part"]).select(
        "row", "weight", "shard", (F.col("slot") + F.col("offset")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard of every document in ``<root>/documents.parquet``, by language, source and length.

    A document weighs its UTF-8 bytes plus 8 for its length field.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    body = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"))
    out = kd_shards(rows, rows["size"], {"lang": rows["lang"], "source": rows["source"], "length": F.log(rows["size"])}, shards)
    return out.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
