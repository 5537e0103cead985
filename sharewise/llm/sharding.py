"""Placing documents on shards with a weighted hash tree.

The shards stand in racks and the racks in regions.  A key descends from the
root: at each level every child draws ``-ln(u) / weight``, where ``u`` is a
uniform number hashed from the key and the child's name, and the smallest draw
wins.  A child therefore gets keys in proportion to its weight, and a change of
weights moves keys only between the children of the nodes on the changed path.

A new shard enters as a region of its own, so it takes keys from all others and
no key moves between older shards.  Only built-in Spark expressions are used.

The key is the document's id; equal ids, null ids included, share a shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.llm.tables import read

SHARDS = 16
#: Rows that one task numbers at most, on average.
ROWS_PER_TASK = 250_000

Tree = Mapping[str, "Tree | tuple[int, float]"]


def shard_tree(shards: int, first: int = SHARDS, racks: int = 2, regions: int = 2) -> Tree:
    """``first`` shards of equal weight dealt over regions and racks, each later one a region of its own."""
    tree: dict = {}
    for shard in range(shards):
        if shard < first:
            region, rack = f"region-{shard % regions}", f"rack-{shard // regions % racks}"
        else:
            region, rack = f"region-of-{shard}", "rack-0"
        tree.setdefault(region, {}).setdefault(rack, {})[f"shard-{shard}"] = (shard, 1.0)
    return tree


def _weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(_weight(child) for child in node.values())


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that ``key`` reaches in ``tree``."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    names = [name for name, child in tree.items() if _weight(child) > 0]
    below = {name: shard_of(key, tree[name], f"{path}/{name}") for name in names}
    if len(names) == 1:
        return below[names[0]]

    def draw(name: str) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / _weight(tree[name])).alias("draw"), F.lit(name).alias("name"))

    winner = F.least(*map(draw, names))["name"]
    return F.element_at(
        F.transform(F.array(winner), lambda won: F.coalesce(*(F.when(won == name, below[name]) for name in names))), 1
    )


def place(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document its shard, its gapless position there, and its shard once there is one more.

    Positions follow buckets of hashed ids, each small enough for one task.
    """
    key = F.col("doc_id")
    buckets = 1 + documents.count() // (shards * ROWS_PER_TASK)
    where = {"shard": shard_of(key, shard_tree(shards)), "_bucket": F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets))}
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        documents.select("doc_id").withColumns(where).groupBy("shard", "_bucket").count()
        .select("shard", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    ).withColumns(where)
    number = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("_number", number)
        .join(before, ["shard", "_bucket"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("_before") + F.col("_number") - 1).alias("slot"),
            shard_of(key, shard_tree(shards + 1)).alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document of a data folder."""
    return place(read(spark, data_dir, "documents").select("doc_id", "text"))
