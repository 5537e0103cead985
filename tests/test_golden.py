from sharewise import feature_distribution
from sharewise.operators.rules import SHIPPED_RULES
from tests.fixtures import SAMPLE_REPORT, SAMPLE_ROWS, SAMPLE_SCHEMA


def _as_units(rows):
    return sorted((r[0], r[1], r[2], round(r[3] * 1000)) for r in rows)


def test_sample_report(spark):
    df = spark.createDataFrame(SAMPLE_ROWS, SAMPLE_SCHEMA)
    out = feature_distribution(df, SHIPPED_RULES)
    assert out.columns == ["Feature_Name", "Feature_Value", "Total", "Percentage"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "bigint", "double"]
    rows = out.collect()
    assert _as_units(rows) == SAMPLE_REPORT
    for r in rows:
        assert r.Percentage == round(r.Percentage * 1000) / 1000


def test_column_rules_and_refusal_of_fractional_totals(spark):
    import pytest
    from pyspark.sql import functions as F

    df = spark.createDataFrame(SAMPLE_ROWS, SAMPLE_SCHEMA)
    rules = {"Feature_A": F.max("N"), "Feature_B": "count", "Feature_C": "sum"}
    out = {(r[0], r[1]): r[2] for r in feature_distribution(df, rules).collect()}
    assert out[("Feature_A", "FA-14")] == 10
    assert out[("Feature_B", "FB-1")] == 2
    with pytest.raises(ValueError, match="Feature_A"):
        feature_distribution(df, {**rules, "Feature_A": F.avg("N")})


def test_rules_table_with_repeats_other_features_and_conflicts(spark):
    import pytest

    from sharewise import rules_from_table

    schema = "Feature_Name string, Rule string"
    table = spark.createDataFrame(
        [
            ("Feature_A", "sum"),
            ("Feature_A", "sum"),
            ("Feature_A", " SUM "),
            ("Feature_B", "count_distinct"),
            ("Feature_C", None),
            (None, "count"),
            ("Feature_Q", "count"),
            ("Feature_Z", "sum"),
            ("Feature_Z", "count"),
        ],
        schema,
    )
    picked = rules_from_table(table, features=["Feature_A", "Feature_B", "Feature_C"])
    assert picked == {"Feature_A": "sum", "Feature_B": "count_distinct"}
    with pytest.raises(ValueError, match="conflicting rules for feature Feature_Z"):
        rules_from_table(table)
    assert rules_from_table(table, features=["Feature_Q"]) == {"Feature_Q": "count"}
