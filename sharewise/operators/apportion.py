"""Apportioning shares to whole units that add up exactly.

Within a group (usually a feature), let ``T`` be a value's total and ``S`` the
exact sum of the group's non-null totals.  With ``U`` units (1000 for
thousandths):

* ``base = floor(U*T / S)`` and ``rem = U*T - S*base``, computed exactly;
* the relative truncation error is ``err = rem / (U*T)`` (0 when ``T = 0``);
* rows are ranked by ``err`` descending, ``Total`` descending, value ascending
  (UTF-8 byte order), nulls last in all three;
* the first ``k = U - sum(base)`` rows get ``base + 1`` units, the others
  ``base``; ``Percentage = units / U``.

Spare units therefore go to the largest *relative* error, not the largest
absolute remainder.  The ``absolute`` method (textbook largest remainder) ranks
by ``rem`` instead.

Exact ranking.  Within a group ``S`` is fixed and, for ``base > 0``,
``err = 1 / (S*base/rem + 1)`` grows with ``rem / base``.  So errors compare
exactly by ``(class, floor(rem/base), (rem mod base)/base)`` where class
separates ``err = 1`` (``base = 0``, ``T > 0``), ``0 < err < 1`` and ``err = 0``.
The quotient is an exact decimal and the fraction has a denominator of at most
``U``, so its double is exact enough to keep distinct fractions apart.

Scale.  ``k <= U``, so only the first ``U`` rows of a group can win.  The plan
is: group sums and deficits by aggregation (one row per group), the first
``U`` candidates per group through ``row_number() <= U`` (which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle, so a group never ships
more than ``U`` rows per partition), the ``k``-th candidate's ranking key as
the group's cut-off, and finally one join of every row with its group's
figures.  No task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharewise.functions.exact import MAX_UNITS, exact, int_div
from sharewise.operators.checkpoints import materialize
from sharewise.operators.joins import attach
from sharewise.operators.ranking import positions

RELATIVE = "relative"
ABSOLUTE = "absolute"

STEP_COLUMNS = [
    "Sum_total",
    "Fraction",
    "Base_Units",
    "Truncated_Fraction",
    "Fractional_Error",
    "Deficit",
    "Units",
    "Percentage",
]


def _group_label(group: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(g).cast("string"), F.lit("NULL")) for g in group]
    return F.concat_ws("/", *parts) if parts else F.lit("all rows")


def _key_columns(values: Sequence[str], method: str) -> tuple[dict[str, Column], list[str]]:
    """Ranking key columns; ascending order on all of them is the ranking."""
    ok = F.col("_ok")
    rem = F.col("_rem")
    base = F.col("Base_Units")
    total = F.col("_total")
    cols: dict[str, Column] = {}
    if method == RELATIVE:
        cls = (
            F.when(~ok, F.lit(3))
            .when(rem == 0, F.lit(2))
            .when(base == 0, F.lit(0))
            .otherwise(F.lit(1))
        )
        cols["_k_class"] = cls
        cols["_k_quot"] = F.when(
            cls == 1, -F.floor(F.try_divide(rem, base))
        ).otherwise(F.lit(0)).cast("decimal(38,0)")
        cols["_k_frac"] = F.when(
            cls == 1, -((rem % base).cast("double") / base.cast("double"))
        ).otherwise(F.lit(0.0))
    elif method == ABSOLUTE:
        cols["_k_class"] = F.when(~ok, F.lit(3)).when(rem == 0, F.lit(2)).otherwise(F.lit(1))
        cols["_k_quot"] = F.when(ok, -rem).otherwise(F.lit(0)).cast("decimal(38,0)")
        cols["_k_frac"] = F.lit(0.0)
    else:
        raise ValueError(f"unknown apportioning method {method!r}")
    cols["_k_tnull"] = total.isNull()
    cols["_k_tneg"] = F.coalesce(-total, F.lit(0).cast("bigint"))
    for i, v in enumerate(values):
        cols[f"_k_vnull{i}"] = F.col(v).isNull()
        cols[f"_k_v{i}"] = F.coalesce(F.col(v).cast("string"), F.lit(""))
    return cols, list(cols)


#: Buckets that a group's values are ranked in first; the final ranking gets `units` rows of each at most.
RANKING_BUCKETS = 64


def rounding_steps(
    totals: DataFrame,
    group: Sequence[str] = ("Feature_Name",),
    values: Sequence[str] = ("Feature_Value",),
    *,
    total: str = "Total",
    units: int = 1000,
    method: str = RELATIVE,
    bounded_groups: bool = False,
    rank_index: bool = False,
    reuse_totals: bool = True,
) -> DataFrame:
    """Every working column of the apportioning, one row per input row.

    ``totals`` has one row per (group, values) with an integral ``total``
    column.  Adds ``Sum_total`` (decimal(38,0)), ``Fraction``, ``Base_Units``,
    ``Truncated_Fraction``, ``Fractional_Error``, ``Deficit``, ``Units``,
    ``Percentage`` and, with ``rank_index``, the 0-based ``Rank_Index`` of each
    row in its group's ranking (all rows ranked, nulls last).

    ``bounded_groups`` declares that the number of groups is small and known
    (for example the feature columns of a schema), so per-group figures are
    broadcast.  A negative total fails the job, naming its group.

    The totals feed four branches (group sums, deficits, candidates, rows).
    With ``reuse_totals`` they are computed once and written to the shared
    checkpoint folder, so the input behind them is scanned and aggregated once
    rather than once per branch.
    """
    if reuse_totals:
        totals = materialize(totals)
    if not 1 <= units <= MAX_UNITS:
        raise ValueError(f"units must lie in 1..{MAX_UNITS}, got {units}")
    group = list(group)
    values = list(values)
    base_cols = totals.columns
    if not group:
        # One group over all rows: a constant key keeps the same plan shape.
        totals = totals.withColumn("_whole", F.lit(0))
        group = ["_whole"]
        bounded_groups = True

    rows, keys = _prepared(totals, group, values, total, units, method, bounded_groups)
    t = F.col(total)
    s = F.col("Sum_total")

    deficits = rows.groupBy(*group).agg(F.sum("Base_Units").alias("_base_sum"))
    deficits = deficits.withColumn("Deficit", (F.lit(units) - F.col("_base_sum")).cast("bigint"))

    # Only rows with a remainder can win a unit, and at most `units` of them:
    # so many of each bucket of a group's values, then of all its buckets.
    order = [F.col(k).asc() for k in keys]
    in_bucket = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    in_group = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    candidates = (
        rows.filter(F.col("_ok") & (F.col("_rem") > 0))
        .select(*group, *keys, F.pmod(F.xxhash64(*values), F.lit(RANKING_BUCKETS)).alias("_bucket"))
        .withColumn("_rn", in_bucket)
        .filter(F.col("_rn") <= units)
        .withColumn("_rn", in_group)
        .filter(F.col("_rn") <= units)
    )
    cutoffs = attach(
        candidates, deficits.select(*group, "Deficit"), group, bounded=bounded_groups
    ).filter(F.col("_rn") == F.col("Deficit"))
    cutoffs = cutoffs.select(*group, F.struct(*keys).alias("_cutoff"))
    per_group = attach(
        deficits.select(*group, "Deficit"), cutoffs, group, bounded=bounded_groups, how="left"
    )
    rows = attach(rows, per_group, group, bounded=bounded_groups)

    won = F.coalesce(F.struct(*keys) <= F.col("_cutoff"), F.lit(False))
    units_col = F.when(F.col("_ok"), F.col("Base_Units") + F.when(won, 1).otherwise(0))
    rows = rows.withColumns(
        {
            "Fraction": F.when(F.col("_ok"), t.cast("double") / s.cast("double")),
            "Truncated_Fraction": F.col("Base_Units").cast("double") / F.lit(units),
            "Deficit": F.when(s.isNotNull() & (s != 0), F.col("Deficit")),
            "Units": units_col.cast("bigint"),
        }
    )
    rows = rows.withColumn("Percentage", F.col("Units").cast("double") / F.lit(units))
    if rank_index:
        rows = positions(rows, group, keys, "Rank_Index", bounded_groups=bounded_groups)
    extra = STEP_COLUMNS + (["Rank_Index"] if rank_index else [])
    return rows.select(*base_cols, *extra)


def apportion(
    totals: DataFrame,
    group: Sequence[str] = ("Feature_Name",),
    values: Sequence[str] = ("Feature_Value",),
    *,
    total: str = "Total",
    units: int = 1000,
    method: str = RELATIVE,
    bounded_groups: bool = False,
) -> DataFrame:
    """``totals`` plus ``Percentage``: shares in whole units summing to 1 per group.

    Percentage is null for a null total and for every row of a group whose
    totals sum to 0 or are all null.
    """
    steps = rounding_steps(
        totals, group, values, total=total, units=units, method=method, bounded_groups=bounded_groups
    )
    return steps.select(*totals.columns, "Percentage")


def _prepared(
    totals: DataFrame,
    group: list[str],
    values: list[str],
    total: str,
    units: int,
    method: str,
    bounded_groups: bool,
) -> tuple[DataFrame, list[str]]:
    """Rows with their group's exact sum, base units, remainder and ranking key."""
    t = F.col(total)
    sums = totals.groupBy(*group).agg(
        F.when(
            F.min(t) < 0,
            F.raise_error(F.concat(F.lit("negative Total in "), _group_label(group))),
        )
        .otherwise(F.sum(exact(t)))
        .alias("Sum_total")
    )
    rows = attach(totals, sums, group, bounded=bounded_groups)
    s = F.col("Sum_total")
    ok = t.isNotNull() & s.isNotNull() & (s != 0)
    rows = (
        rows.withColumn("_total", t.cast("bigint"))
        .withColumn("_ok", ok)
        .withColumn("_scaled", F.when(ok, exact(t) * F.lit(units)))
        .withColumn("Base_Units", F.when(ok, int_div("_scaled", "Sum_total")).cast("bigint"))
        .withColumn("_rem", F.when(ok, F.col("_scaled") % s))
        .withColumn(
            "Fractional_Error",
            F.when(
                ok,
                F.when(t == 0, F.lit(0.0)).otherwise(
                    F.col("_rem").cast("double") / F.col("_scaled").cast("double")
                ),
            ),
        )
    )
    key_exprs, keys = _key_columns(values, method)
    return rows.withColumns(key_exprs), keys


def ranking_keys(
    totals: DataFrame,
    group: Sequence[str] = ("Feature_Name",),
    values: Sequence[str] = ("Feature_Value",),
    *,
    total: str = "Total",
    units: int = 1000,
    method: str = RELATIVE,
    bounded_groups: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Rows with ``Sum_total``, ``Base_Units``, ``Fractional_Error`` and the
    exact ranking key columns (ascending on all keys = spare-unit order).

    Used by reports that need positions in the ranking rather than units.
    """
    return _prepared(totals, list(group), list(values), total, units, method, bounded_groups)
