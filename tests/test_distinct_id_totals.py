"""Features totalled by distinct ids: exact for any values, without long values beside the ids."""

import random
import re
from collections import defaultdict

import pytest

from sharewise.functions.normalize import normalized
from sharewise.operators.totals import feature_totals

RULES = {"Feature_A": "sum", "Feature_B": "count_distinct", "Feature_C": "count_distinct"}
LONG = "a value of thirty-two characters"
VALUES = [None, "", " ", "b", "B ", "é" * 16, LONG[:-1], LONG, LONG.upper(), f"{LONG}.", f" {LONG}. "]


def table(spark, n=400):
    pick = random.Random(3)
    ids = [None, "", *map(str, range(20))]
    rows = [(pick.choice(ids), pick.choice("xyz"), pick.choice(VALUES), pick.choice(VALUES), 1) for _ in range(n)]
    # A value that has no id, and rows that come twice.
    rows = [*rows, (None, "x", "only without an id", None, 1), *rows[:50]]
    return rows, spark.createDataFrame(rows, "Id string, Feature_A string, Feature_B string, Feature_C string, N int")


def expected(rows, form):
    ids = defaultdict(set)
    for row in rows:
        for at, feature in ((2, "Feature_B"), (3, "Feature_C")):
            ids[feature, form(row[at])].add(row[0])
    return {key: len(found - {None}) for key, found in ids.items()}


def totals(df):
    found = [tuple(r) for r in df.where("Feature_Name <> 'Feature_A'").collect()]
    assert len({r[:2] for r in found}) == len(found)
    return {(name, value): total for name, value, total in found}


def test_distinct_ids_of_short_long_and_null_values(spark):
    rows, df = table(spark)
    found = feature_totals(df, RULES)
    assert totals(found) == expected(rows, lambda value: value)
    assert {r.Feature_Value: r.Total for r in found.where("Feature_Name = 'Feature_A'").collect()} == {
        value: sum(row[1] == value for row in rows) for value in "xyz"
    }
    assert feature_totals(df.limit(0), RULES).count() == 0


def test_no_aggregate_holds_values_with_ids(spark):
    plan = feature_totals(table(spark, 1)[1], RULES)._jdf.queryExecution().optimizedPlan().toString()
    with_ids = [keys for keys in re.findall(r"Aggregate \[([^\]]*)\]", plan) if re.search(r"\b_?[Ii]d#", keys)]
    assert with_ids and not any("Feature_Value#" in keys for keys in with_ids)


@pytest.mark.parametrize("largest", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_distinct_ids_of_folded_values(spark, largest):
    rows, df = table(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", largest)
    try:
        found = totals(feature_totals(df, RULES, fold=normalized))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == expected(rows, lambda value: value and (value.strip().lower() or None) or None)
