"""Connected components of a graph whose links are rows, however large a component is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.common import materialize


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` as the side of a join that is never collected on the driver.

    For narrow tables that grow with the input: while they are small enough to
    broadcast, many joins one after another would each hold a copy there.
    """
    return table.hint("merge")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node nearby: the larger neighbours of a node, or the rest and itself."""
    near = links if not larger else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    if larger:
        moved = near.filter("b > a").join(shuffled(lowest), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.join(shuffled(lowest), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none that has a smaller one itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 OR up + down > 1").isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node with a smaller one: columns ``node`` and ``root``.

    ``links`` has two columns of comparable nodes.  Each round turns
    neighbourhoods into stars around their smallest node; the number of rounds
    grows with the logarithm of the graph's size, and they end when only
    separate stars are left.  Every round is written to the shared folder, so a
    lost executor never repeats earlier ones.
    """
    a, b = links.columns
    stars = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "links")
    while not _are_stars(stars):
        stars = materialize(_star(_star(stars, larger=True), larger=False), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
