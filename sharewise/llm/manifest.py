"""A Merkle manifest: one root digest for a dataset, and a proof for every row.

Every row's digest is a leaf.  Within a tree (one per language, say) the leaves
stand in order; while several nodes remain, every ``FANOUT`` consecutive ones are
hashed into one.  The last node is the tree's root; the trees' roots are hashed
together in the same way into the root of the whole dataset.  A row's proof is
its path: for every level the digests left and right of its node.  Whoever has
the root can tell from a row and its path alone whether the row is unchanged.

The rank of a leaf, written in digits of base ``FANOUT``, says where it belongs.
Within blocks of ``FANOUT ** LEVELS`` nodes the lowest digit is grouped away
again and again, nesting the nodes below each new one; a block then holds its
whole subtree in one row, from which ``transform`` and ``explode`` read the paths
without any join.  Blocks are leaves of the next tier, which is built alike;
the path above a block is joined to it once, one row per block.

A null field counts as such, not as empty text.  Rows without a tree form a tree
of their own, which comes first.  Rows of equal order (repeated ids) stand in
order of their digests, and rows without an order come last in their tree.  An
empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharewise.llm.tables import saved
from sharewise.operators.ranking import positions

FANOUT = 8
#: Levels of one block, which holds FANOUT ** LEVELS nodes at most.
LEVELS = 4
BLOCK = FANOUT**LEVELS


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes so that no two rows read alike."""
    return F.sha2(F.concat(*map(_field, fields)), 256)


def _hash(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, size, digest, below``: one row per block of ``nodes``.

    ``nodes`` has ``tree``, the tree's ``size``, and each node's ``rank``,
    ``digest`` and ``item``.
    """
    digits = [f"digit{level}" for level in range(LEVELS)]
    rank = F.col("rank")
    rows = nodes.select(
        "tree", "size", F.floor(rank / BLOCK).alias("block"), "digest", F.col("item").alias("below"),
        *[F.floor(rank / FANOUT**level).cast("long").bitwiseAND(F.lit(FANOUT - 1)).alias(d) for level, d in enumerate(digits)],
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1 :]).agg(run.alias("below"))
        # A tree that is down to one node has its root already.
        several = F.col("size") > FANOUT**level
        rows = rows.withColumn("digest", F.when(several, _hash(F.col("below.digest"))).otherwise(F.col("below")[0]["digest"]))
    return rows


def _paths(run: Column, level: int, size: Column) -> Column:
    """``item, path`` of every node below ``run``, the nodes of one run at ``level``."""

    def beside(node: Column, at: Column) -> Column:
        digests = F.transform(run, lambda other: other["digest"])
        step = F.struct(
            F.array_join(F.slice(digests, 1, at), "").alias("before"),
            F.array_join(F.slice(digests, at + 2, FANOUT), "").alias("after"),
        )
        steps = F.when(size > FANOUT**level, F.array(step)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
        if level == 0:
            return F.array(F.struct(node["below"].alias("item"), steps.alias("path")))
        below = _paths(node["below"], level - 1, size)
        return F.transform(below, lambda leaf: F.struct(leaf["item"].alias("item"), F.concat(leaf["path"], steps).alias("path")))

    return F.flatten(F.transform(run, beside))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of ``nodes``, the blocks of those blocks, and so on to one block per tree."""
    tiers = []
    while True:
        tiers.append(saved(_blocks(nodes), "manifest-blocks"))
        largest = tiers[-1].agg(F.max("size")).first()[0]
        if largest is None or largest <= BLOCK:
            return tiers
        nodes = tiers[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "digest",
            F.struct("tree", "block").alias("item"),
        )


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``item`` and ``path``; ``above`` has the path from each tree's root and what else its rows need."""
    carried = [c for c in above.columns if c not in ("tree", "block", "path")]
    for depth, blocks in enumerate(reversed(tiers)):
        leaves = F.explode(_paths(F.col("below"), LEVELS - 1, F.col("size")))
        rows = blocks.join(above.withColumnRenamed("path", "_above"), ["tree", "block"]).select("_above", *carried, leaves.alias("_leaf"))
        path = F.concat("_leaf.path", "_above").alias("path")
        last = depth == len(tiers) - 1
        above = rows.select("_leaf.item" if last else "_leaf.item.*", path, *carried)
    return above


def prove(rows: DataFrame, leaf: str, tree: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row's ``leaf`` digest with its ``subroot``, ``root`` and ``path``.

    ``order`` and the columns ``keep`` stay.  ``path`` lists, from the leaf up,
    the digests ``before`` and ``after`` the row's node as one text each.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # no tree sorts first
    item = F.struct(F.col(order).alias("order"), F.col(leaf).alias("leaf"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)])
    leaves = saved(rows.select(named.alias("tree"), item.alias("item")), "manifest-leaves")
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    keys = leaves.select("tree", "item", F.col("item.order").alias("_order"), F.col("item.leaf").alias("digest"))
    ranked = positions(keys, ["tree"], ["_order", "digest"], "rank").join(sizes, "tree")
    documents = _tiers(ranked.select("tree", "size", "rank", "digest", "item"))

    roots = documents[-1].select(F.lit("").alias("tree"), F.col("digest"), F.struct("tree", F.col("digest").alias("subroot")).alias("item"))
    roots = positions(roots.withColumn("_order", F.col("item.tree")), ["tree"], ["_order"], "rank")
    trees = _tiers(roots.select("tree", F.lit(sizes.count()).alias("size"), "rank", "digest", "item"))

    start = F.array().cast("array<struct<before:string,after:string>>")
    top = trees[-1].select("tree", "block", start.alias("path"), F.col("digest").alias("root"))
    of_tree = _descend(trees, top).select("item.tree", F.lit(0).cast("long").alias("block"), "path", "item.subroot", "root")
    kept = [F.col(f"item.keep{i}").alias(c) for i, c in enumerate(keep)]
    return _descend(documents, of_tree).select(
        F.col("item.order").alias(order), *kept, F.col("item.leaf").alias(leaf), "subroot", "root", "path"
    )


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row of this ``leaf`` digest leads to along ``path``; the row is unchanged if it is the known root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
