"""Frequent combinations of values of different features, found level by level.

A combination can only be frequent if all of its parts are.  So only frequent
single values are numbered, pairs are counted among them, and a longer
combination is counted only in rows where all of its parts are frequent.

With a least share of s, one set of features has at most 1 / s frequent
combinations, so every list of them that is sent to all tasks is small however
large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.jobs.tables import FEATURE_TABLE, read_table, typed_features
from sharewise.operators.checkpoints import materialize
from sharewise.operators.totals import NAME, VALUE, long_form

LEAST_SHARE = Fraction(1, 1000)

#: Per set of features (their positions), its frequent combinations of item numbers in ascending order; smaller sets first.
Known = dict[tuple[int, ...], list[tuple[int, ...]]]


def candidate_sets(known: Known, size: int) -> list[tuple[int, ...]]:
    """The sets of ``size`` features whose parts all have frequent combinations."""
    singles = [s[0] for s in known if len(s) == 1]
    longer = [(*s, f) for s in known if len(s) == size - 1 for f in singles if f > s[-1]]
    return [s for s in longer if all(part in known for part in combinations(s, size - 1))]


def count_candidates(baskets: DataFrame, known: Known, sets: list[tuple[int, ...]], span: int) -> DataFrame:
    """``features, key, rows``: partial counts of the combinations of ``sets`` whose parts are all frequent.

    ``baskets`` has one column of item numbers (from 1, null if not frequent) per feature, then ``rows``.
    ``features`` is a position in ``sets``.  A key is the place of the combination without its last
    item among the frequent ones, times ``span``, plus that item.
    """
    places = {s: {c: i for i, c in enumerate(found)} for s, found in known.items()}
    keys = {
        s: np.array([(places[s[:-1]][c[:-1]] if len(s) > 1 else 0) * span + c[-1] for c in found], np.int64) for s, found in known.items()
    }

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *items, rows = [c.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            held: dict[tuple[int, ...], np.ndarray] = {}  # each row's place among a set's frequent combinations, or -1
            for s, frequent in keys.items():
                key = items[s[-1]] + (held[s[:-1]] * span if len(s) > 1 else 0)
                at = np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)
                held[s] = np.where(frequent[at] == key, at, -1)
            for i, s in enumerate(sets):
                inside = np.logical_and.reduce([held[part] >= 0 for part in combinations(s, len(s) - 1)])
                found, number = np.unique((held[s[:-1]] * span + items[s[-1]])[inside], return_inverse=True)
                counts = np.bincount(number, rows[inside], len(found)).astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(found), i, np.int32)), pa.array(found), pa.array(counts)], ["features", "key", "rows"])

    return baskets.mapInArrow(count, "features int, key long, rows long")


def frequent_combinations(rows: DataFrame, features: list[str], least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """``Features, Values, Rows, Lift`` of every combination of two or more values with the ``least_share`` of ``rows``.

    Null is a value.  ``Lift`` compares the rows with what independent features would give.
    """
    features = sorted(features)
    n = rows.count()
    enough = F.col("n") * least_share.denominator >= n * least_share.numerator
    counts = long_form(rows, features, carry=[]).groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias("n")).where(enough)
    # Numbers rise with the feature's name, so a combination in order of numbers is in order of names.
    listed = sorted(counts.collect(), key=lambda r: (r[NAME], r[VALUE] is not None, r[VALUE] or ""))
    schema = f"item int, {NAME} string, {VALUE} string, n bigint"
    items = rows.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(listed, 1)], schema)

    numbered = rows.select(*[F.col(f).cast("string").alias(f) for f in features])
    for feature in features:
        own = items.where(F.col(NAME) == feature).select(F.col(VALUE).alias("_value"), F.col("item").alias(f"_{feature}"))
        numbered = numbered.join(F.broadcast(own), F.col(feature).eqNullSafe(F.col("_value")), "left").drop(feature, "_value")
    # Rows that agree in all frequent values are counted once and weighed.
    baskets = materialize(numbered.groupBy(*[f"_{f}" for f in features]).agg(F.count(F.lit(1)).alias("rows")))

    span = len(listed) + 1
    known: Known = {}
    for i, row in enumerate(listed, 1):
        known.setdefault((features.index(row[NAME]),), []).append((i,))
    found: list[tuple[tuple[int, ...], int]] = []
    for size in range(2, len(features) + 1):
        sets = candidate_sets(known, size)
        if not sets:
            break
        counted = count_candidates(baskets, known, sets, span)
        frequent = counted.groupBy("features", "key").agg(F.sum("rows").alias("n")).where(enough).orderBy("features", "key").collect()
        for row in frequent:
            before, item = divmod(row["key"], span)
            combination = (*known[sets[row["features"]][:-1]][before], item)
            known.setdefault(sets[row["features"]], []).append(combination)
            found.append((combination, row["n"]))
    found = rows.sparkSession.createDataFrame([(list(c), n) for c, n in found], "combination array<int>, n bigint")

    parts = found.select("combination", F.col("n").alias("Rows"), F.explode("combination").alias("item")).join(F.broadcast(items), "item")
    parts = parts.groupBy("combination", "Rows").agg(F.array_sort(F.collect_list(F.struct("item", NAME, VALUE, "n"))).alias("parts"))
    expected = F.aggregate("parts", F.lit(float(n)), lambda share, part: share * (part["n"] / F.lit(float(n))))
    return parts.select(
        F.col(f"parts.{NAME}").alias("Features"), F.col(f"parts.{VALUE}").alias("Values"), "Rows", (F.col("Rows") / expected).alias("Lift")
    )


def frequent_value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations that hold at least a thousandth of the typed rows."""
    rows = read_table(spark, data_dir, FEATURE_TABLE)
    return frequent_combinations(rows, typed_features(rows))
