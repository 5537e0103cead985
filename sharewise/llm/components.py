"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharewise.llm.tables import saved


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours (only the larger, or only the others and itself) to the least of them."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("least").alias("a"), "b")
    return moved.select(F.col("least").alias("a"), "b").unionAll(least.select(F.col("least").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its least node.

    Every round hooks neighbours to the least node nearby, over two written
    tables, until the links form stars.  The rounds grow with the logarithm of
    the number of links, and no task holds a component.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        wide = _hook(links, larger=True).where("a <> b").distinct()
        links = saved(_hook(wide, larger=False).where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            break
        mark = state
    roots = links.select("a").distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(roots)
