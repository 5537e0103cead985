"""A small weighted sample of the typed rows that keeps two features' row counts exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.jobs.tables import FEATURE_TABLE, read_table
from sharewise.operators.checkpoints import materialize
from sharewise.operators.joins import attach
from sharewise.operators.totals import NAME, VALUE, long_form

#: One row is drawn of so many consecutive ones: 1.5 % of a table.
ONE_IN = 67
MATCHED = ["Feature_A", "Feature_B"]
MEASURED = ["Feature_C", "Feature_D", "Feature_E"]


def weighted_sample(rows: DataFrame, matched: list[str]) -> DataFrame:
    """One in ``ONE_IN`` rows, plus a row of every combination of ``matched`` values that would be missing.

    ``Weight`` is the number of table rows that a row stands for.  The rows of each
    combination weigh as much as the table has of them, so the weights of every
    value of each matched feature add up to its number of rows.
    """
    # One row of each run of consecutive ones: every row has the same chance, and the
    # size hardly varies, as it would if each row were drawn on its own.
    row = F.col("_row")
    drawn = F.pmod(F.xxhash64(row - row % ONE_IN), F.lit(ONE_IN)) == row % ONE_IN
    sample = materialize(rows.withColumn("_row", F.monotonically_increasing_id()).where(drawn).drop("_row"))
    known = rows.groupBy(*matched).agg(F.count(F.lit(1)).alias("_rows"))
    taken = sample.groupBy(*matched).agg(F.count(F.lit(1)).alias("_drawn"))
    cells = materialize(attach(known, taken, matched, bounded=False, how="left"))
    missing = attach(rows, cells.where("_drawn is null").select(*matched), matched, bounded=False)
    added = missing.groupBy(*matched).agg(F.min(F.struct(*rows.columns)).alias("_one")).select("_one.*")
    weights = cells.select(*matched, (F.col("_rows") / F.coalesce("_drawn", F.lit(1))).alias("Weight"))
    return attach(sample.unionByName(added), weights, matched, bounded=False).select(*rows.columns, "Weight")


def share_errors(rows: DataFrame, sample: DataFrame, features: list[str]) -> DataFrame:
    """``Feature_Name, Weighted, Plain``: the largest error of a value's share, with and without the weights."""
    one, none = F.lit(1.0), F.lit(0.0)
    table = rows.withColumns({"_table": one, "_weighted": none, "_plain": none})
    drawn = sample.withColumns({"_table": none, "_weighted": F.col("Weight"), "_plain": one}).drop("Weight")
    parts = ["_table", "_weighted", "_plain"]
    sums = long_form(table.unionByName(drawn), features, carry=parts).groupBy(NAME, VALUE).agg(*[F.sum(p).alias(p) for p in parts])
    sums = materialize(sums)
    all_values = sums.groupBy(NAME).agg(*[F.sum(p).alias(f"{p}_all") for p in parts])
    shares = attach(sums, all_values, [NAME], bounded=True)
    share = {p: F.try_divide(p, f"{p}_all") for p in parts}
    error = {name: F.max(F.abs(share[p] - share["_table"])).alias(name) for name, p in (("Weighted", "_weighted"), ("Plain", "_plain"))}
    return shares.groupBy(NAME).agg(*error.values())


def matched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of a folder's typed rows; prints how far other features' shares are off."""
    rows = read_table(spark, data_dir, FEATURE_TABLE)
    sample = materialize(weighted_sample(rows, MATCHED))
    for error in share_errors(rows, sample, MEASURED).orderBy(NAME).collect():  # one per feature
        print(f"{error[NAME]}: largest error of a share {error.Weighted:.4f}, without weights {error.Plain:.4f}")
    return sample
