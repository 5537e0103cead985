"""Rules: how each feature's values are totalled.

A rule is named by a string or given as an aggregate ``Column``:

* ``sum``            sum of the non-null measure (null when every measure is null)
* ``count``          rows with a non-null id (repeated ids count each time)
* ``count_distinct`` distinct non-null ids
* any aggregate ``Column`` over the carried columns, for example
  ``F.sum(F.round(F.col("price") * 100)).cast("bigint")`` for cents.

Rules can be read from a table of ``(Feature_Name, Rule)`` rows at run time, so
new features and rules need no code change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM = "sum"
COUNT = "count"
COUNT_DISTINCT = "count_distinct"
RULE_NAMES = (SUM, COUNT, COUNT_DISTINCT)

Rule = str | Column

# The rules the report ships with for its three sample features.
SHIPPED_RULES: dict[str, str] = {"Feature_A": SUM, "Feature_B": COUNT, "Feature_C": SUM}

# Named rules written as SQL aggregate text over the input's Id and N columns.
SQL_RULES: dict[str, str] = {
    SUM: "SUM(N)",
    COUNT: "COUNT(Id)",
    COUNT_DISTINCT: "COUNT(DISTINCT Id)",
}


def check_rules(features: Sequence[str], rules: Mapping[str, Rule]) -> None:
    """Fail before any work when a feature has no rule or an unknown one."""
    for feature in features:
        if feature not in rules:
            raise ValueError(f"no rule for feature {feature}")
        rule = rules[feature]
        if isinstance(rule, str) and rule not in RULE_NAMES:
            raise ValueError(f"unknown rule {rule!r} for feature {feature}")


def rules_from_table(
    rules: DataFrame,
    name_col: str = "Feature_Name",
    rule_col: str = "Rule",
    features: Sequence[str] | None = None,
) -> dict[str, str]:
    """Read a ``(Feature_Name, Rule)`` table into a mapping.

    The rules shape the plan, so they reach the driver; only distinct
    ``(name, rule)`` pairs do, and with ``features`` given only the rules of
    those features, so what is collected is bounded by the input's width
    rather than by the size of the rules table.
    """
    name, rule = F.col(name_col), F.col(rule_col)
    picked = rules.select(name.alias("_name"), rule.alias("_rule")).where(name.isNotNull() & rule.isNotNull())
    if features is not None:
        picked = picked.where(F.col("_name").isin(list(features)))
    out: dict[str, str] = {}
    for row in picked.distinct().collect():
        feature, text = row[0], row[1].strip().lower()
        if feature in out and out[feature] != text:
            raise ValueError(f"conflicting rules for feature {feature}")
        out[feature] = text
    return out


def sql_rules(rules: Mapping[str, str]) -> dict[str, str]:
    """Named rules as SQL aggregate text."""
    out = {}
    for feature, rule in rules.items():
        if rule not in SQL_RULES:
            raise ValueError(f"unknown rule {rule!r} for feature {feature}")
        out[feature] = SQL_RULES[rule]
    return out
