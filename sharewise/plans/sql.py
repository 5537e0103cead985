"""The distribution report as Spark SQL over a registered view.

Rules are SQL aggregate text per feature (``SUM(N)``, ``COUNT(Id)``,
``COUNT(DISTINCT Id)``, or any aggregate over the view's columns).  The view
name, feature columns and literals are bound as named parameters
(``IDENTIFIER(:name)`` and ``args=``), never spliced into the text; only the
rule texts, which are SQL by definition, become part of the statement.

The apportioning is written the same way as the DataFrame operator: grand
totals and deficits by GROUP BY, at most ``:units`` candidates per group, ranked
within buckets of its values first, the deficit-th candidate's ranking key as the group's cut-off, and
one join of every row with its group's cut-off.  The ranking key compares
relative truncation errors exactly (see ``sharewise.operators.apportion``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sharewise.functions.fields import MAX_FEATURES, feature_names

# Apportioning CTEs over a CTE named `totals` with columns
# {group}, Feature_Value, Total.  {group} / {group_eq} / {group_t} are filled
# with the query's own fixed grouping columns; {hint} with a broadcast hint
# when the number of groups is known to be small.
_APPORTION_CTES = """
sums AS (
  SELECT {group},
         CASE WHEN MIN(Total) < 0
              THEN raise_error(concat('negative Total in ', concat_ws('/', {group})))
              ELSE SUM(CAST(Total AS DECIMAL(38,0))) END AS S
  FROM totals GROUP BY {group}
),
steps AS (
  SELECT {hint_s} {group_t}, t.Feature_Value, t.Total, s.S,
         (t.Total IS NOT NULL AND s.S IS NOT NULL AND s.S <> 0) AS ok,
         CAST(t.Total AS DECIMAL(38,0)) * :units AS scaled
  FROM totals t JOIN sums s ON {group_eq_ts}
),
based AS (
  SELECT *,
         CASE WHEN ok THEN CAST(scaled div S AS BIGINT) END AS base,
         CASE WHEN ok THEN scaled % S END AS rem
  FROM steps
),
keyed AS (
  SELECT *,
         named_struct(
           'c', CASE WHEN NOT ok THEN 3 WHEN rem = 0 THEN 2 WHEN base = 0 THEN 0 ELSE 1 END,
           'q', CAST(CASE WHEN ok AND rem <> 0 AND base <> 0
                          THEN -floor(try_divide(rem, base)) ELSE 0 END AS DECIMAL(38,0)),
           'f', CASE WHEN ok AND rem <> 0 AND base <> 0
                     THEN -(CAST(rem % base AS DOUBLE) / CAST(base AS DOUBLE)) ELSE 0D END,
           'tn', Total IS NULL,
           't', coalesce(-Total, 0L),
           'vn', Feature_Value IS NULL,
           'v', coalesce(Feature_Value, '')) AS rk
  FROM based
),
deficits AS (
  SELECT {group}, :units - SUM(base) AS k FROM keyed GROUP BY {group}
),
bucketed AS (
  SELECT {group}, rk,
         ROW_NUMBER() OVER (PARTITION BY {group}, pmod(xxhash64(Feature_Value), 64) ORDER BY rk) AS rn
  FROM keyed WHERE ok AND rem > 0
),
candidates AS (
  SELECT {group}, rk,
         ROW_NUMBER() OVER (PARTITION BY {group} ORDER BY rk) AS rn
  FROM bucketed WHERE rn <= :units
),
cutoffs AS (
  SELECT {hint_d} {group_c}, c.rk AS cutoff
  FROM (SELECT * FROM candidates WHERE rn <= :units) c
  JOIN deficits d ON {group_eq_cd} AND c.rn = d.k
)
SELECT {hint_cut} {group_k}, k.Feature_Value, k.Total,
       CAST(k.base + CASE WHEN k.rk <= cut.cutoff THEN 1 ELSE 0 END AS DOUBLE) / :units AS Percentage
FROM keyed k LEFT JOIN cutoffs cut ON {group_eq_kcut}
"""


def _apportion_sql(group: Sequence[str], bounded: bool) -> str:
    def eq(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{g} <=> {b}.{g}" for g in group)

    def cols(alias: str) -> str:
        return ", ".join(f"{alias}.{g}" for g in group)

    return _APPORTION_CTES.format(
        group=", ".join(group),
        group_t=cols("t"),
        group_c=cols("c"),
        group_k=cols("k"),
        group_eq_ts=eq("t", "s"),
        group_eq_cd=eq("c", "d"),
        group_eq_kcut=eq("k", "cut"),
        hint_s="/*+ BROADCAST(s) */" if bounded else "",
        hint_d="/*+ BROADCAST(d) */" if bounded else "",
        hint_cut="/*+ BROADCAST(cut) */" if bounded else "",
    )


# One aggregate call without nested calls, which can take a FILTER clause.
_SINGLE_CALL = re.compile(r"\s*\w+\s*\([^()]*\)\s*")
_DISTINCT_COUNT = re.compile(r"\s*COUNT\s*\(\s*DISTINCT\s+([^(),]+)\)\s*", re.IGNORECASE)


def _totals_sql(rules_sql: Mapping[str, str], names: Sequence[str], long: str, group: str, args: dict) -> str:
    """Totals of every feature in one pass over the rows ``long``, each under its own rule text.

    A filter keeps each rule to its own features.  For a distinct count, where a
    filter would make Spark double all rows and spread them by id, the counted
    expression is null for other features instead.  Rule texts of several calls
    are evaluated for every feature and used for their own.
    """
    by_rule: dict[str, list[str]] = {}
    for name in names:
        args[f"name{len(args)}"] = name
        by_rule.setdefault(rules_sql[name], []).append(f":name{len(args) - 1}")
    cases = ""
    for text, members in by_rule.items():
        own = f"Feature_Name IN ({', '.join(members)})"
        if distinct := _DISTINCT_COUNT.fullmatch(text):
            total = f"COUNT(DISTINCT CASE WHEN {own} THEN {distinct[1]} END)"
        else:
            total = f"{text} FILTER (WHERE {own})" if _SINGLE_CALL.fullmatch(text) else text
        cases += f" WHEN {own} THEN CAST({total} AS BIGINT)"
    # By value first: when memory runs short, Spark groups by sorting, and values differ sooner than feature names.
    keys = ", ".join(reversed(group.split(", ")))
    return f"SELECT {group}, CASE{cases} END AS Total FROM ({long}) GROUP BY {keys}"


def _long_sql(features: Sequence[str], args: dict) -> str:
    """Unpivot the view's feature columns with ``stack``; null values keep their row."""
    pairs = []
    for i, feature in enumerate(features):
        args[f"feature{i}"] = feature
        pairs.append(f":feature{i}, CAST(IDENTIFIER(:feature{i}) AS STRING)")
    args["features"] = len(features)
    return (
        "SELECT *, stack(:features, " + ", ".join(pairs) + ") AS (Feature_Name, Feature_Value)"
        " FROM IDENTIFIER(:view)"
    )


def _check(features: Sequence[str], rules_sql: Mapping[str, str]) -> None:
    if not features:
        raise ValueError("no feature columns to report on")
    for feature in features:
        if feature not in rules_sql:
            raise ValueError(f"no rule for feature {feature}")


def _feature_totals(features: Sequence[str], rules_sql: Mapping[str, str], args: dict) -> str:
    return _totals_sql(rules_sql, features, _long_sql(features, args), "Feature_Name, Feature_Value", args)


def feature_totals_sql(
    spark: SparkSession, view: str, features: Sequence[str], rules_sql: Mapping[str, str]
) -> DataFrame:
    """``Feature_Name, Feature_Value, Total`` for the features of a view."""
    _check(features, rules_sql)
    args: dict = {"view": view}
    return spark.sql(_feature_totals(features, rules_sql, args), args=args)


def feature_distribution_sql(
    spark: SparkSession,
    view: str,
    features: Sequence[str],
    rules_sql: Mapping[str, str],
    units: int = 1000,
) -> DataFrame:
    """The distribution report as one SQL statement over ``view``."""
    _check(features, rules_sql)
    args: dict = {"view": view, "units": units}
    text = f"""
WITH totals AS ({_feature_totals(features, rules_sql, args)}),
{_apportion_sql(["Feature_Name"], bounded=True)}
"""
    return spark.sql(text, args=args)


def file_report_sql(
    spark: SparkSession,
    view: str,
    rules_sql: Mapping[str, str],
    units: int = 1000,
) -> DataFrame:
    """Per-file report over a view of parsed lines
    ``(source_file, Id, Features array<string>, N)``."""
    args: dict = {"view": view, "units": units}
    names = [name for name in feature_names(MAX_FEATURES) if name in rules_sql]

    totals = _totals_sql(
        rules_sql, names, "SELECT * FROM long", "source_file, Feature_Name, Feature_Value", args
    )
    text = f"""
WITH long AS (
  SELECT source_file, Id, N, concat('Feature_', char(65 + pos)) AS Feature_Name, value AS Feature_Value
  FROM IDENTIFIER(:view) LATERAL VIEW posexplode(Features) p AS pos, value
),
totals AS ({totals}),
{_apportion_sql(["source_file", "Feature_Name"], bounded=False)}
"""
    return spark.sql(text, args=args)


def view_rows_sql(spark: SparkSession, view: str) -> DataFrame:
    """All rows and columns of a registered view."""
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": view})


def feature_share_sql(spark: SparkSession, view: str, feature: str) -> DataFrame:
    """One feature's summed measure per value over the grand total of all its
    values, the grand total taken by an uncorrelated scalar subquery."""
    text = """
SELECT Feature_Value, Total,
       CASE WHEN Total IS NOT NULL
            THEN try_divide(CAST(Total AS DOUBLE), CAST((SELECT SUM(N) FROM IDENTIFIER(:view)) AS DOUBLE))
       END AS Fraction
FROM (
  SELECT IDENTIFIER(:feature) AS Feature_Value, SUM(N) AS Total
  FROM IDENTIFIER(:view) GROUP BY IDENTIFIER(:feature)
)
"""
    return spark.sql(text, args={"view": view, "feature": feature})
