import pytest

from sharewise import apportion, rounding_steps
from sharewise.operators.apportion import ABSOLUTE
from tests.brute import brute_steps

SCHEMA = "Feature_Name string, Feature_Value string, Total bigint"

# (case, [(value, total)], {value: expected thousandths or None})
CASES = [
    ("single", [("a", 5)], {"a": 1000}),
    ("exact", [("a", 1), ("b", 3)], {"a": 250, "b": 750}),
    ("tie_at_cut", [("a", 1), ("b", 1), ("c", 1)], {"a": 334, "b": 333, "c": 333}),
    ("tie_by_total", [("a", 1), ("b", 2)], {"a": 333, "b": 667}),
    ("tiny_share", [("a", 1), ("b", 2999)], {"a": 1, "b": 999}),
    ("zero_total", [("a", 0), ("b", 1), ("c", 6)], {"a": 0, "b": 143, "c": 857}),
    ("null_key", [(None, 1), ("a", 2), ("b", 4)], {None: 143, "a": 286, "b": 571}),
    ("null_key_tie", [(None, 1), ("a", 1), ("b", 1)], {None: 333, "a": 334, "b": 333}),
    ("null_total", [("a", None), ("b", 1), ("c", 6)], {"a": None, "b": 143, "c": 857}),
    ("all_zero", [("a", 0), ("b", 0)], {"a": None, "b": None}),
    ("huge", [("a", 8000000000000000000), ("b", 4000000000000000000)], {"a": 667, "b": 333}),
]


def test_rounding_cases(spark):
    rows = [(case, v, t) for case, items, _ in CASES for v, t in items]
    out = apportion(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r.Feature_Name, r.Feature_Value): r.Percentage for r in out}
    assert len(out) == len(rows)
    for case, _, expected in CASES:
        for v, units in expected.items():
            p = got[(case, v)]
            assert (None if p is None else round(p * 1000)) == units, (case, v)


def test_many_values_more_than_units(spark):
    rows = [("f", f"v{i:04d}", 1) for i in range(1500)]
    out = apportion(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.Feature_Value: round(r.Percentage * 1000) for r in out}
    assert sum(got.values()) == 1000
    assert all(got[f"v{i:04d}"] == (1 if i < 1000 else 0) for i in range(1500))


def test_negative_total_fails_naming_feature(spark):
    df = spark.createDataFrame([("neg_feature", "a", -1), ("neg_feature", "b", 4)], SCHEMA)
    with pytest.raises(Exception, match="negative Total in neg_feature"):
        apportion(df).collect()


def test_empty_input_gives_empty_report(spark):
    out = apportion(spark.createDataFrame([], SCHEMA))
    assert out.collect() == []
    assert out.columns == ["Feature_Name", "Feature_Value", "Total", "Percentage"]


def _compare_with_brute(spark, df, units=1000, method="relative"):
    steps = rounding_steps(df, units=units, method=method, rank_index=True).collect()
    rows = [(r.Feature_Name, r.Feature_Value, r.Total) for r in steps]
    brute = brute_steps(rows, units=units, method=method)
    assert len(steps) == len(brute)
    for r in steps:
        b = brute[(r.Feature_Name, r.Feature_Value)]
        assert r.Sum_total == b["S"]
        assert r.Base_Units == b["base"]
        assert r.Units == b["units"], (r, b)
        assert r.Rank_Index == b["rank"]
        assert r.Deficit == (b["k"] if b["S"] not in (None, 0) else None)


def test_against_brute_force_on_share_totals(spark, sf001):
    df = spark.read.parquet(f"{sf001}/share_totals.parquet")
    _compare_with_brute(spark, df)


def test_against_brute_force_on_odd_share_totals(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/share_totals.parquet")
    _compare_with_brute(spark, df)


def test_textbook_against_brute_force(spark, sf001):
    df = spark.read.parquet(f"{sf001}/share_totals.parquet")
    _compare_with_brute(spark, df, method=ABSOLUTE)


def test_basis_points_against_brute_force(spark, sf001):
    df = spark.read.parquet(f"{sf001}/share_totals.parquet")
    _compare_with_brute(spark, df, units=10000)


def test_repartitioning_changes_nothing(spark, sf001):
    df = spark.read.parquet(f"{sf001}/share_totals.parquet")
    a = sorted(apportion(df).collect(), key=str)
    b = sorted(apportion(df.repartition(13, "Feature_Value")).collect(), key=str)
    assert a == b
