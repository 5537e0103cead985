"""Totals of every feature value under its feature's rule.

The wide input (an id, feature columns, a measure) is unpivoted into
``(Feature_Name, Feature_Value, id, measure)`` rows (an ``Expand`` inside the
scan's code-generated stage) and aggregated once for all features.  Partial
aggregation before the shuffle absorbs hot values.

Distinct-id features are totalled in two steps so no aggregate ever holds a
set of ids: first group by ``(feature, value, id)`` - which removes repeated
ids and spreads a hot value over many tasks by id - then count the surviving
ids per value.

In a wide table these features are totalled apart from the others, with a short
key in place of long values, so that a task does not hold a long text once for
every id.  Long rows that are already there, and tables with outer keys, often
come out of joins: they are read once, and their sum and count features ride
along the same two steps with a null id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DecimalType, IntegerType, LongType, ShortType

from sharewise.operators.checkpoints import saved
from sharewise.operators.joins import attach
from sharewise.operators.rules import COUNT, COUNT_DISTINCT, SUM, Rule, check_rules

NAME = "Feature_Name"
VALUE = "Feature_Value"


def feature_columns(df: DataFrame, id_col: str = "Id", measure: str = "N", by: Sequence[str] = ()) -> list[str]:
    """The feature columns of a wide table: everything but id, measure and keys."""
    skip = {id_col, measure, *by}
    return [c for c in df.columns if c not in skip]


def long_form(
    df: DataFrame,
    features: Sequence[str],
    *,
    carry: Sequence[str],
) -> DataFrame:
    """One row per input row and feature: ``carry..., Feature_Name, Feature_Value``.

    A null feature value keeps its row.
    """
    projected = df.select(*carry, *[F.col(f).cast("string").alias(f) for f in features])
    return projected.unpivot(list(carry), list(features), NAME, VALUE)


def feature_totals(
    df: DataFrame,
    rules: Mapping[str, Rule],
    features: Sequence[str] | None = None,
    *,
    id_col: str = "Id",
    measure: str = "N",
    by: Sequence[str] = (),
    fold: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``by..., Feature_Name, Feature_Value, Total``: one row per feature value.

    Every feature is grouped on its own; a null value is one group and values
    compare exactly.  ``by`` adds outer grouping keys (for example the source
    file), so each key gets its own report.  ``fold`` turns values into the form
    that they are reported in (named rules only).
    """
    by = list(by)
    if features is None:
        features = feature_columns(df, id_col, measure, by)
    features = list(features)
    if not features:
        raise ValueError("no feature columns to report on")
    check_rules(features, rules)

    customs = {f: r for f, r in rules.items() if f in features and isinstance(r, Column)}
    if customs:
        if fold is not None:
            raise ValueError("values can't be folded under rules that are aggregate columns")
        return _custom_totals(df, rules, features, id_col, measure, by)

    distinct = [] if by else [f for f in features if rules[f] == COUNT_DISTINCT]
    others = {f: rules[f] for f in features if f not in distinct}
    parts = []
    if others:
        long = long_form(df, list(others), carry=[*by, id_col, measure])
        parts.append(long_totals(long, others, id_col=id_col, measure=measure, by=by, fold=fold))
    if distinct:
        parts.append(_distinct_id_totals(long_form(df, distinct, carry=[id_col]), id_col, fold))
    return reduce(DataFrame.unionByName, parts)


def _short_key(value: Column) -> Column:
    """Bytes that stand for a value: its own if fewer than 32, else their SHA-256 digest, which has 32."""
    return F.when(F.octet_length(value) < 32, value.cast("binary")).otherwise(F.unhex(F.sha2(value, 256)))


def _distinct_id_totals(long: DataFrame, id_col: str, fold: Callable[[Column], Column] | None) -> DataFrame:
    """``Feature_Name, Feature_Value, Total``: the distinct non-null ids of each value."""
    values = long.select(NAME, VALUE).distinct()
    ids = long.where(F.col(id_col).isNotNull()).select(NAME, _short_key(F.col(VALUE)).alias("_key"), id_col)
    if fold is not None:
        # Saved, so that Spark knows its size before it plans the join: ids are shuffled for it only if it is large.
        forms = saved(values.select(NAME, _short_key(F.col(VALUE)).alias("_key"), fold(F.col(VALUE)).alias(VALUE)), "value-forms")
        ids = attach(ids, forms.withColumn("_form", _short_key(F.col(VALUE))).drop(VALUE), [NAME, "_key"], bounded=False)
        ids = ids.select(NAME, F.col("_form").alias("_key"), id_col)
        values = forms.select(NAME, VALUE).distinct()
    counts = ids.distinct().groupBy(NAME, "_key").agg(F.count(F.lit(1)).alias("Total"))
    totals = attach(values.withColumn("_key", _short_key(F.col(VALUE))), counts, [NAME, "_key"], bounded=False, how="left")
    return totals.select(NAME, VALUE, F.coalesce("Total", F.lit(0).cast("bigint")).alias("Total"))


def long_totals(
    long: DataFrame,
    rules: Mapping[str, str],
    *,
    id_col: str = "Id",
    measure: str = "N",
    by: Sequence[str] = (),
    fold: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Totals from long rows ``by..., Id, N, Feature_Name, Feature_Value``.

    ``rules`` maps every feature name that may occur to a named rule; a name
    outside it fails the job, naming the feature.  ``fold`` turns values into
    the form that they are reported in.  It runs on the distinct values of each
    feature (with their ids where the rule counts distinct ids), not on every row.
    """
    by = list(by)
    for feature, rule in rules.items():
        if rule not in (SUM, COUNT, COUNT_DISTINCT):
            raise ValueError(f"unknown rule {rule!r} for feature {feature}")
    sums = [f for f, r in rules.items() if r == SUM]
    counts = [f for f, r in rules.items() if r == COUNT]
    distinct = [f for f, r in rules.items() if r == COUNT_DISTINCT]
    keys = [*by, NAME, VALUE]
    name = F.col(NAME)
    missing = F.raise_error(F.concat(F.lit("no rule for feature "), name))

    if not distinct:
        agg = long.groupBy(*keys).agg(
            F.sum(measure).alias("_sum"), F.count(id_col).alias("_count")
        )
        if fold is not None:
            agg = agg.withColumn(VALUE, fold(F.col(VALUE))).groupBy(*keys).agg(
                F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count")
            )
        total = (
            F.when(name.isin(sums), F.col("_sum"))
            .when(name.isin(counts), F.col("_count"))
            .otherwise(missing)
        )
        return agg.select(*keys, total.cast("bigint").alias("Total"))

    distinct_id = F.when(name.isin(distinct), F.col(id_col))
    first = long.groupBy(*keys, distinct_id.alias("_id")).agg(
        F.sum(measure).alias("_sum"), F.count(id_col).alias("_count")
    )
    if fold is not None:
        first = first.withColumn(VALUE, fold(F.col(VALUE))).groupBy(*keys, "_id").agg(
            F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count")
        )
    second = first.groupBy(*keys).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_count").alias("_count"),
        F.count("_id").alias("_distinct"),
    )
    total = (
        F.when(name.isin(sums), F.col("_sum"))
        .when(name.isin(counts), F.col("_count"))
        .when(name.isin(distinct), F.col("_distinct"))
        .otherwise(missing)
    )
    return second.select(*keys, total.cast("bigint").alias("Total"))


def _custom_totals(
    df: DataFrame,
    rules: Mapping[str, Rule],
    features: list[str],
    id_col: str,
    measure: str,
    by: list[str],
) -> DataFrame:
    """Totals when some rules are aggregate Columns: every distinct rule is
    evaluated per group and each feature picks its own."""
    named = {SUM: F.sum(measure), COUNT: F.count(id_col), COUNT_DISTINCT: F.count_distinct(id_col)}
    exprs: list[Column] = []
    choice = None
    for i, feature in enumerate(features):
        rule = rules[feature]
        agg = named[rule] if isinstance(rule, str) else rule
        exprs.append(agg.alias(f"_rule{i}"))
        cond = F.col(NAME) == F.lit(feature)
        choice = F.when(cond, F.col(f"_rule{i}")) if choice is None else choice.when(cond, F.col(f"_rule{i}"))
    carried = [c for c in df.columns if c not in features and c not in by]
    long = long_form(df, features, carry=[*by, *carried])
    keys = [*by, NAME, VALUE]
    agg = long.groupBy(*keys).agg(*exprs)
    for i, feature in enumerate(features):
        dtype = agg.schema[f"_rule{i}"].dataType
        if not _integral(dtype):
            raise ValueError(
                f"the rule of {feature} gives {dtype.simpleString()}, not whole numbers; "
                "scale it to fixed point in the rule, e.g. F.sum(F.round(F.col('price') * 100)).cast('bigint')"
            )
    return agg.select(*keys, choice.cast("bigint").alias("Total"))


def _integral(dtype: DataType) -> bool:
    """Whether totals of this type are whole numbers (apportioning is exact
    only on integers, so fractional totals are refused rather than cut)."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return True
    return isinstance(dtype, DecimalType) and dtype.scale == 0
