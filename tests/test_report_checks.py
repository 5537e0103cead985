"""The report's checks fail the run for any kind of broken report."""

import pytest
from pyspark.sql import functions as F

from sharewise import feature_distribution
from sharewise.jobs.typed_rows import check_report

FEATURES = ["Feature_A", "Feature_B"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(str(i), f"a{i % 3}", f"b{i % 7}" if i % 5 else None, i) for i in range(60)]
    return spark.createDataFrame(data, "Id string, Feature_A string, Feature_B string, N int")


@pytest.fixture(scope="module")
def report(rows):
    return feature_distribution(rows, {"Feature_A": "sum", "Feature_B": "count"}, FEATURES).cache()


def test_a_right_report_passes(rows, report):
    checks = {row.Feature_Name: row for row in check_report(report, rows, FEATURES).collect()}
    assert sorted(checks) == FEATURES
    assert all(row.Rows_Match and row.Floor_Or_Ceil and row.Monotone and row.Units_Sum == 1000 for row in checks.values())


@pytest.mark.parametrize(
    "broken",
    [
        lambda df: df.withColumn("Percentage", F.when(F.col("Feature_Value") == "a1", 0.9).otherwise(F.col("Percentage"))),
        lambda df: df.where("NOT Feature_Value <=> 'a2'"),
        lambda df: df.where("Feature_Name <> 'Feature_A'"),
    ],
    ids=["wrong share", "missing value", "missing feature"],
)
def test_a_broken_report_fails(rows, report, broken):
    with pytest.raises(ValueError, match="Feature_A"):
        check_report(broken(report), rows, FEATURES)
