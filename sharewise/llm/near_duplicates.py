"""Groups of near-duplicate documents, found with an LSH forest.

Documents are compared by their sets of distinct 5-word shingles; two are linked
when the intersection is at least ``SIMILARITY`` % of the union.

* Documents with equal sets collapse to one node, so copies cost nothing more.
* Each node's MinHash signature, rotated to ``TREES`` different starts, is
  sorted once per tree.  A node's candidates are the neighbours with which it
  shares the longest prefix; where many nodes are alike, the order goes by as
  many more values as it takes to tell them apart.
* Where a node's last neighbour still shares ``DEPTH`` values, more partners may
  stand behind it.  All nodes of such crowds are joined on their rarest shingles,
  of which any two similar sets share one, so no link is lost in a crowd.
* Candidates are confirmed on their full sets: first within small groups of
  neighbours, each set travelling once, then between groups that are still
  apart, the most similar pairs first.  Pairs already connected need no check.

A document without words has no shingles, is linked with nothing and stays.
Rows with the same id and text are one document: both stay or both go.  Rows
without an id can be linked, but name a group only if it has no id at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.llm.components import components
from sharewise.llm.shingles import VALUES, WordHashes, shingle_set, signature, similar
from sharewise.llm.tables import read, saved, split_by_key

SIMILARITY = 75
TREES = 16
#: Neighbours on either side of a node that become its candidates, per tree.
NEIGHBOURS = 4
#: First values shared with the last neighbour that make a crowd; 1 in 6,000 pairs at 75 % shares fewer in every tree.
DEPTH = 3
#: Equal signature values, out of ``VALUES``, below which a pair is no candidate: five standard deviations under 75 %.
LEAST_EQUAL = 31
#: Rows of all trees that are sorted in one task, on average.
ROWS = 100_000
#: Nodes that are compared in one task at a time, on average.
GROUP = 48


def sketch(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, node, n_shingles, signature`` per document; ``node`` stands for the shingle set."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, sizes, signatures = [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), hashes)
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found).astype(">u2").tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "node", "n_shingles", "signature"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        of_batches, f"doc_id {kind}, text_key long, node binary, n_shingles long, signature binary"
    )


def _edge(trees: np.ndarray, paths: np.ndarray, nodes: pa.Array) -> pa.RecordBatch:
    """Rows at the edge of a partition, each packed into ``a`` so that it sorts like the row; ``equal`` is -1."""
    packed = [tree.tobytes() + path.tobytes() + node for tree, path, node in zip(trees.astype(">i4"), paths, nodes.to_pylist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(packed, pa.binary()), pa.array(packed, pa.binary()), pa.array([-1] * len(packed), pa.int32())], names=["a", "b", "equal"]
    )


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, end = batch.column(0).to_pylist(), 4 + 2 * VALUES
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int.from_bytes(x[:4], "big") for x in rows], pa.int32()),
                pa.array([x[4:end] for x in rows], pa.binary()),
                pa.array([x[end:] for x in rows], pa.binary()),
            ],
            names=["tree", "path", "node"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in sorted rows of (tree, path, node).

    Nodes in crowds come as pairs with themselves, ``equal`` 0.  The first and
    last ``NEIGHBOURS`` rows follow, for the pairs across partitions.
    """
    seen = 0
    kind = np.dtype((">u2", VALUES))
    trees, paths, nodes = np.zeros(0, np.int32), np.zeros((0, VALUES), ">u2"), pa.array([], pa.binary())
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(trees)
        trees = np.concatenate([trees, batch.column(0).to_numpy(zero_copy_only=False)])
        paths = np.concatenate([paths, np.frombuffer(b"".join(batch.column(1).to_pylist()), kind).reshape(-1, VALUES)])
        nodes = pa.concat_arrays([nodes, batch.column(2).cast(pa.binary())])
        if seen < NEIGHBOURS:
            fresh = slice(old, old + NEIGHBOURS - seen)
            yield _edge(trees[fresh], paths[fresh], nodes[fresh])
        seen += batch.num_rows
        left, right, equal = [], [], []
        for step in range(1, NEIGHBOURS + 1):
            at = np.arange(max(0, old - step), len(trees) - step)
            same = (paths[at] == paths[at + step]).sum(axis=1)
            at = at[good := (trees[at] == trees[at + step]) & (paths[at, 0] == paths[at + step, 0]) & (same >= LEAST_EQUAL)]
            left.append(at)
            right.append(at + step)
            equal.append(same[good])
        far = np.arange(max(0, old - NEIGHBOURS), len(trees) - NEIGHBOURS)
        end = far + NEIGHBOURS
        far = far[(trees[far] == trees[end]) & (paths[far, :DEPTH] == paths[end, :DEPTH]).all(axis=1)]
        crowd = np.union1d(far, far + NEIGHBOURS)
        left.append(crowd)
        right.append(crowd)
        equal.append(np.zeros(len(crowd), np.int64))
        yield pa.RecordBatch.from_arrays(
            [nodes.take(pa.array(np.concatenate(left))), nodes.take(pa.array(np.concatenate(right))), pa.array(np.concatenate(equal).astype(np.int32))],
            names=["a", "b", "equal"],
        )
        trees, paths, nodes = trees[-NEIGHBOURS:], paths[-NEIGHBOURS:], nodes[-NEIGHBOURS:]
    yield _edge(trees, paths, nodes)


def candidate_pairs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``a, b, equal``: neighbours in any tree, with their number of equal signature values; and each ``node`` in a crowd.

    Pairs may come twice if they stand across the edge of a partition.
    """
    step = 2 * VALUES // TREES
    starts = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = nodes.select("node", "signature", starts).select(
        "tree",
        F.concat(
            F.substring("signature", F.col("tree") * step + 1, F.lit(2 * VALUES)),
            F.substring("signature", F.lit(1), F.col("tree") * step),
        ).alias("path"),
        "node",
    )
    parts = 1 + nodes.count() * TREES // ROWS
    ordered = rows.repartitionByRange(parts, "tree", "path").sortWithinPartitions("tree", "path", "node")
    pairs = ordered.mapInArrow(_neighbours, "a binary, b binary, equal int")
    found = saved(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("equal").alias("equal")), "near-pairs")
    edges = found.where("equal < 0").select("a").repartition(1).sortWithinPartitions("a")
    across = edges.mapInArrow(lambda batches: _neighbours(_edge_rows(batches)), "a binary, b binary, equal int").where("equal >= 0")
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "equal").distinct()
    found = found.where("equal >= 0").unionAll(saved(across, "near-pairs"))
    return found.where("equal > 0"), found.where("equal = 0").select(F.col("a").alias("node")).distinct()


def _shingles_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles`` (sorted 64-bit hashes) for the ``wanted`` nodes, each from one of its documents."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])

    texts = documents.select(F.xxhash64("text").alias("text_key"), F.col("doc_id").alias("_id"), "text")
    near, _ = split_by_key(texts, wanted, "text_key")
    chosen = near.join(wanted, (near["text_key"] == wanted["text_key"]) & near["_id"].eqNullSafe(wanted["doc_id"]))
    return chosen.select("node", "text").mapInArrow(of_batches, "node binary, shingles binary")


def _links_in_groups(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Confirmed links inside small groups of nodes that share a near neighbour."""
    both = pairs.select("a", "b").unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("hub"))
    hubs = near.select(F.col("node").alias("hub"), F.col("hub").alias("next"))
    grouped = saved(near.join(hubs, "hub").select("node", F.col("next").alias("hub")), "near-groups")
    sizes = grouped.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    keyed = grouped.join(sizes, "hub").select("node", "hub", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))

    def confirm(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        found = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        group = list(range(len(nodes)))
        links = []
        for i in range(len(nodes)):
            for j in range(i):
                if group[i] != group[j] and similar(found[i], found[j], SIMILARITY):
                    links.append((nodes[i], nodes[j]))
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return sets.join(keyed, "node").groupBy("hub", "part").applyInArrow(confirm, "a binary, b binary")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [
                similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), SIMILARITY)
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a binary, b binary")


def _rare_shingles(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each set its rarest shingles, as many as it takes to share one with any similar set.

    ``place`` counts a set's shingles from the rarest on.  Where the set is the
    smaller one of a pair, those marked ``short`` are enough.
    """

    def as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            ends = np.cumsum([0, *(len(x) // 8 for x in found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["node", "shingles"])

    lists = sets.select("node", "shingles").mapInArrow(as_lists, "node binary, shingles array<bigint>")
    lists = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    every = lists.select("node", "component", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    shared = every.join(every.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1"), "shingle")
    of_node = Window.partitionBy("node")
    alone = F.col("size") - F.count(F.lit(1)).over(of_node)
    placed = shared.withColumn("place", alone + F.row_number().over(of_node.orderBy("often", "shingle")) - 1)
    return placed.where(f"100 * (size - place) >= {SIMILARITY} * size").select(
        "shingle", "node", "component", "size", "place",
        F.expr(f"{100 + SIMILARITY} * (size - place) >= {2 * SIMILARITY} * size").alias("short"),
    )


def pairs_in_crowds(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b, equal``: pairs of ``sets`` in different groups, all similar ones among them, with their number of rare shingles in common.

    Nodes of a shingle's largest group are never paired with each other, so
    thousands of near copies that are already connected cost little.
    """
    rare = saved(_rare_shingles(sets, groups), "near-shingles")
    of_group = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("nodes"))
    largest = of_group.groupBy("shingle").agg(F.max_by("component", "nodes").alias("largest"), F.count(F.lit(1)).alias("groups"))
    rare = rare.join(largest.where("groups > 1"), "shingle").withColumn("apart", F.col("component") != F.col("largest"))
    rare = saved(rare.drop("largest", "groups"), "near-shingles")

    def paired(x: DataFrame, y: DataFrame) -> DataFrame:
        can_be_similar = F.expr(
            f"""x.shingle = y.shingle AND x.component <> y.component AND x.size <= y.size AND 100 * x.size >= {SIMILARITY} * y.size
            AND {100 + SIMILARITY} * least(x.size - x.place, y.size - y.place) >= {SIMILARITY} * (x.size + y.size)"""
        )
        both = x.where("short").alias("x").join(y.alias("y"), can_be_similar)
        return both.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    pairs = paired(rare.where("apart"), rare).unionAll(paired(rare.where("NOT apart"), rare.where("apart")))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("int").alias("equal"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` between their names; a name without a group is a node of its own."""
    joined = saved(components(links), "near-merged")
    larger = joined.select(F.col("node").alias("component"), F.col("component").alias("larger"))
    old = groups.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component"))
    return old.unionAll(joined.join(groups, "node", "left_anti"))


def _connected(pairs: DataFrame, sets: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """``groups`` once no pair between two groups is left unchecked.

    The ``most`` similar pairs of every two groups come first, then eight times as many, and so on.
    """
    while True:
        for end in ("a", "b"):
            of_end = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
            pairs = pairs.drop(f"group_{end}").join(of_end, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
        pairs = pairs.where("group_a <> group_b")
        between = Window.partitionBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b")).orderBy(F.desc("equal"), "a", "b")
        pairs = saved(pairs.withColumn("place", F.row_number().over(between)), "near-pairs")
        if pairs.isEmpty():
            return groups
        found = saved(_confirmed(pairs.where(F.col("place") <= most), sets), "near-links")
        if not found.isEmpty():
            between_groups = found.join(pairs, ["a", "b"]).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
            groups = saved(_merged(groups, between_groups), "near-components")
        pairs = pairs.where(F.col("place") > most).drop("place")
        most *= 8


def linked_nodes(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, component`` for all nodes that are linked with another."""
    pairs, crowded = candidate_pairs(nodes)
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowded).distinct()
    wanted = saved(nodes.join(ends, "node").select("node", "doc_id", "text_key"), "near-wanted")
    sets = saved(_shingles_of(documents, wanted).dropDuplicates(["node"]), "near-sets")
    links = saved(_links_in_groups(sets, pairs), "near-links")
    groups = _connected(pairs, sets, saved(components(links), "near-components"), most=4)
    more = saved(pairs_in_crowds(sets.join(crowded, "node", "left_semi"), groups), "near-pairs")
    return _connected(more, sets, groups, most=256)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` per document.

    ``component_id`` is the least id among all documents reachable over links.
    """
    sketches = saved(sketch(documents), "sketches")
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    nodes = saved(nodes.select("node", "signature", "first.doc_id", "first.text_key", F.col("doc_id").alias("least_id")), "near-nodes")
    groups = linked_nodes(documents, nodes)
    of_node = nodes.select("node", "least_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = of_node.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(of_node.join(names, "component").select("node", "component_id"), "near-names")
    return sketches.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the least id, with its own columns."""
    surplus = near_duplicate_groups(documents).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    surplus = saved(surplus.distinct(), "near-surplus")
    rows = documents.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_key"))
    near, others = split_by_key(rows, surplus, "_key")
    same = near["_row.doc_id"].eqNullSafe(surplus["_id"]) & (near["_key"] == surplus["_key"])
    return near.join(surplus, same, "left_anti").unionAll(others).select("_row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of a data folder."""
    found = near_duplicate_groups(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
