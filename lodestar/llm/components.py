"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import join_shuffled, written


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's larger (or, one way, all smaller) neighbours at its least one."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    sides = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else down
    least = sides.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
    near = join_shuffled(sides, least, F.col("a") == F.col("node"))
    if both_ways:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    rest = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select(F.col("node").alias("a"), F.col("least").alias("b")).unionByName(rest).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, from links (a, b) of long ids.

    Alternates two steps that turn every component into a star around its least
    node; the number of passes grows with the logarithm of the longest path. Returns
    ``node`` and ``component``; the least node itself is not listed.
    """
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = written(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while (now := links.agg(mark.alias("m")).first()["m"]) != before and now[0]:
        before = now
        links = written(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
