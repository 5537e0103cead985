"""Rounding a cross table so that cells, row sums and column sums are all proper roundings.

A share is properly rounded when it gets the whole units below or above its exact
value.  Rounding cell by cell breaks the margins.  A set of units that keeps all of
them always exists, but finding it takes a view of the whole table, which may have
any number of rows and columns.  So the table is first made small:

* Rows of at most half a unit are put together, in the order of their values, into
  lines of less than one unit; columns likewise.  A line that gets one unit or none
  gives each of its members one or none, which is proper for all of them.
* That leaves at most four lines per unit either way, however large the table is.
  One task finds the units of this small table.
* A unit of a cell that stands for several pairs goes to the largest of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharewise.functions.exact import EXACT, exact
from sharewise.operators.checkpoints import materialize
from sharewise.operators.joins import attach


def running_total(amounts: DataFrame, order: str, amount: str, name: str) -> DataFrame:
    """``amounts`` plus ``name``: the sum of ``amount`` over all rows before, by the unique ``order``.

    Rows are dealt to partitions by range; only one sum per partition is handed on.
    """
    count = int(amounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = amounts.repartitionByRange(count, F.col(order).asc_nulls_last()).withColumn("_part", F.spark_partition_id())
    dealt = materialize(dealt)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    earlier = earlier.select("_part", F.sum("_sum").over(before.orderBy("_part")).alias("_earlier"))
    within = F.sum(amount).over(before.partitionBy("_part").orderBy(F.col(order).asc_nulls_last()))
    none = F.lit(0).cast(EXACT)
    rows = attach(dealt.withColumn("_within", within), earlier, ["_part"], bounded=True)
    total = F.coalesce("_within", none) + F.coalesce("_earlier", none)
    return rows.withColumn(name, total.cast(EXACT)).drop("_part", "_within", "_earlier")


def _lines(totals: DataFrame, side: str, whole: int, units: int, name: str) -> DataFrame:
    """The number of the line that each value of ``side`` belongs to.

    A value of over half a unit is a line of its own: no two such begin in the same half.
    """
    margins = totals.groupBy(side).agg(F.sum(exact(F.col("Total"))).alias("_margin"))
    margins = running_total(margins, side, "_margin", "_before")
    half = F.expr(f"(_before * {2 * units}) div {whole}BD")
    large = F.expr(f"_margin * {2 * units} > {whole}BD")
    return margins.select(side, (half * 2 + large.cast("int")).cast("int").alias(name))


def fill_cells(possible: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One or no unit per ``possible`` cell, so that rows and columns get exactly as many as they need.

    Each row first takes the columns that need most; then units are moved along
    shortest paths until no row lacks any.
    """
    given = np.zeros_like(possible)
    rows, columns = rows.copy(), columns.copy()
    for i in np.argsort(-rows, kind="stable"):
        open_columns = np.flatnonzero(possible[i] & (columns > 0))
        taken = open_columns[np.argsort(-columns[open_columns], kind="stable")][: rows[i]]
        given[i, taken] = True
        columns[taken] -= 1
        rows[i] -= len(taken)
    while rows.any():
        start = int(np.flatnonzero(rows)[0])
        to_column, to_row = np.full(len(columns), -1), np.full(len(rows), -1)
        reached = np.array([start])
        seen = np.zeros(len(rows), bool)
        seen[start] = True
        end = None
        while end is None:
            fresh = np.flatnonzero(to_column < 0)
            steps = (possible[reached] & ~given[reached])[:, fresh]
            hit = steps.any(axis=0)
            to_column[fresh[hit]] = reached[steps[:, hit].argmax(axis=0)]
            fresh = fresh[hit]
            if not len(fresh):
                raise ValueError("the margins can't be met")
            if (columns[fresh] > 0).any():
                end = int(fresh[columns[fresh] > 0][0])
                break
            unseen = np.flatnonzero(~seen)
            steps = given[unseen][:, fresh]
            hit = steps.any(axis=1)
            to_row[unseen[hit]] = fresh[steps[hit].argmax(axis=1)]
            reached = unseen[hit]
            seen[reached] = True
        columns[end] -= 1
        while True:
            row = int(to_column[end])
            given[row, end] = True
            if row == start:
                break
            end = int(to_row[row])
            given[row, end] = False
        rows[start] -= 1
    return given


def _solve(table: pa.Table) -> pa.Table:
    """Units of each cell, from the whole units and the remains of cells and, where a line is null, of margins."""
    row, column = (table.column(c).fill_null(-1).to_numpy() for c in ("_row", "_column"))
    whole, remains = table.column("_whole").to_numpy(), table.column("_remains").to_numpy()
    row_lines, i = np.unique(row, return_inverse=True)
    column_lines, j = np.unique(column, return_inverse=True)
    # Line 0 of either side stands for the margins.  Their cells take up what a margin
    # lacks to the next whole unit, so that all sums to be met are whole.
    shape = (len(row_lines), len(column_lines))
    possible, units = np.zeros(shape, bool), np.zeros(shape, np.int64)
    possible[i, j], units[i, j] = remains, whole
    upper = units + possible
    rows = upper[:, 0] - units[:, 1:].sum(axis=1)
    columns = upper[0] - units[1:].sum(axis=0)
    rows[0], columns[0] = upper[0, 1:].sum() - units[0, 0], upper[1:, 0].sum() - units[0, 0]
    units += fill_cells(possible, rows, columns)
    cells = (row >= 0) & (column >= 0) & (units[i, j] > 0)
    return pa.table({"_row": row[cells], "_column": column[cells], "_units": units[i, j][cells]})


def balanced_shares(totals: DataFrame, row: str, column: str, units: int = 1000) -> DataFrame:
    """``totals`` (one ``Total`` per ``row`` and ``column`` value) plus ``Percentage`` in whole ``units``.

    Each cell, each row's sum and each column's sum is its exact share of the whole
    rounded down or up, and all add up to 1.  Null values are values.  ``Percentage``
    is null for a null total, and everywhere if the totals add up to nothing.  A
    negative total fails the job.
    """
    totals = materialize(totals)
    negative = F.raise_error(F.lit("negative Total in a cross table"))
    whole = totals.agg(F.when(F.min("Total") < 0, negative).otherwise(F.sum(exact(F.col("Total"))))).first()[0]
    if not whole:
        return totals.withColumn("Percentage", F.lit(None).cast("double"))
    whole = int(whole)
    cells = totals.where("Total > 0")
    for side, name in ((row, "_row"), (column, "_column")):
        cells = attach(cells, _lines(cells.select(side, "Total"), side, whole, units, name), [side], bounded=False)
    largest = F.min(F.struct((-F.col("Total")).alias("_rank"), F.col(row).alias("_a"), F.col(column).alias("_b")))
    merged = materialize(cells.groupBy("_row", "_column").agg(F.sum(exact(F.col("Total"))).alias("_sum"), largest.alias("_largest")))
    table = merged.cube("_row", "_column").agg((F.sum("_sum") * units).cast(EXACT).alias("_scaled")).select(
        "_row", "_column", F.expr(f"_scaled div {whole}BD").alias("_whole"), F.expr(f"_scaled % {whole}BD > 0").alias("_remains")
    )
    solved = table.groupBy().applyInArrow(_solve, "_row int, _column int, _units long")
    # Every cell here has a unit, so there are no more of them than units.
    given = attach(merged, solved, ["_row", "_column"], bounded=True).select(
        F.col("_largest._a").alias(row), F.col("_largest._b").alias(column), "_units"
    )
    share = F.coalesce("_units", F.lit(0)) / F.lit(float(units))
    out = attach(totals, given, [row, column], bounded=True, how="left")
    return out.withColumn("Percentage", F.when(F.col("Total").isNotNull(), share)).drop("_units")
