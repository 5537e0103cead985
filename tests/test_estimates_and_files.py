"""Jobs whose rows no SQL statement states: estimates against exact figures,
normalised values against a plain Python normalisation, and the file reports
against each other."""

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from sharewise.jobs import delivered, typed_rows
from sharewise.plans.sql import feature_totals_sql


@pytest.fixture(scope="module")
def rows(sf001):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{sf001}/feature_table.parquet')").fetchall()


FEATURES = [f"Feature_{c}" for c in "ABCDEFGH"]


def test_approx_distinct_within_five_percent(spark, sf001, rows):
    got = {r.Feature_Name: r.Approx_Distinct for r in typed_rows.approx_distinct(spark, sf001).collect()}
    assert set(got) == set(FEATURES)
    for i, feature in enumerate(FEATURES, start=1):
        exact = len({r[i] for r in rows if r[i] is not None})
        assert abs(got[feature] - exact) <= 0.05 * exact


def test_heavy_values_found_with_close_shares(spark, sf001, rows):
    got = {(r.Feature_Name, r.Feature_Value): r.Row_Share for r in typed_rows.heavy_values(spark, sf001).collect()}
    n = len(rows)
    for i, feature in enumerate(FEATURES, start=1):
        for value, count in Counter(r[i] for r in rows).items():
            share = count / n
            if share >= 0.01:
                assert abs(got[(feature, value)] - share) <= 0.001
            elif share < 0.009:
                assert (feature, value) not in got


def test_quantiles_within_rank_error(spark, sf001):
    totals = defaultdict(list)
    for r in typed_rows.rule_totals(spark, sf001).collect():
        if r.Total is not None:
            totals[r.Feature_Name].append(r.Total)
    for r in typed_rows.total_quantiles(spark, sf001).collect():
        values = sorted(totals[r.Feature_Name])
        n = len(values)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _normal(value):
    if value is None:
        return None
    out = unicodedata.normalize("NFC", value).strip().lower()
    return out or None


def test_normalized_report_merges_variants(spark, sf0001):
    rules = typed_rows.read_rules(spark, sf0001)
    rows = duckdb.connect().execute(f"SELECT * FROM read_parquet('{sf0001}/feature_table.parquet')").fetchall()
    want = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for i, feature in enumerate(FEATURES, start=1):
            want[feature][_normal(r[i])].append(r)
    got = {(r.Feature_Name, r.Feature_Value): r.Total for r in typed_rows.normalized_report(spark, sf0001).collect()}
    expected = {}
    for feature, groups in want.items():
        for value, members in groups.items():
            rule = rules[feature]
            if rule == "sum":
                ns = [m[-1] for m in members if m[-1] is not None]
                total = sum(ns) if ns else None
            elif rule == "count":
                total = sum(1 for m in members if m[0] is not None)
            else:
                total = len({m[0] for m in members if m[0] is not None})
            expected[(feature, value)] = total
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_report_sql_equals_dataframe(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    a = delivered.per_file_report(spark, path)
    b = delivered.per_file_report_sql(spark, path).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_all_files_report_sums_per_file_totals(spark, sf0001):
    """For sum and count rules the all-files total is the sum of the per-file totals."""
    rules = typed_rows.read_rules(spark, sf0001)
    per_file = defaultdict(int)
    seen = set()
    for r in delivered.per_file_report(spark, sf0001).collect():
        if rules[r.Feature_Name] != "count_distinct":
            seen.add((r.Feature_Name, r.Feature_Value))
            if r.Total is not None:
                per_file[(r.Feature_Name, r.Feature_Value)] += r.Total
    combined = {
        (r.Feature_Name, r.Feature_Value): r.Total
        for r in delivered.all_files_report(spark, sf0001).collect()
        if rules[r.Feature_Name] != "count_distinct"
    }
    assert set(combined) == seen
    for key, total in combined.items():
        assert (total or 0) == per_file[key]


def test_cumulative_days_add_up_daily_reports(spark, sf0001):
    daily = defaultdict(int)
    days = set()
    for r in delivered.daily_feature_a(spark, sf0001).collect():
        days.add(r.Landing_Date)
        daily[(r.Landing_Date, r.Feature_Value)] += r.Total or 0
    cumulative = {(r.As_Of, r.Feature_Value): r.Total for r in delivered.cumulative_daily_feature_a(spark, sf0001).collect()}
    assert {d for d, _ in cumulative} == days
    for (as_of, value), total in cumulative.items():
        assert (total or 0) == sum(t for (d, v), t in daily.items() if v == value and d <= as_of)


def test_sampled_report_close_for_counted_features(spark, sf001):
    """Held-out check: count-rule shares from a 10% sample stay near the exact ones."""
    rules = typed_rows.read_rules(spark, sf001)
    exact = {(r.Feature_Name, r.Feature_Value): r.Percentage for r in typed_rows.report(spark, sf001).collect()}
    sampled = typed_rows.sampled_report(spark, sf001).collect()
    units = defaultdict(int)
    for r in sampled:
        if r.Percentage is not None:
            units[r.Feature_Name] += round(r.Percentage * 1000)
        if rules[r.Feature_Name] == "count" and exact.get((r.Feature_Name, r.Feature_Value), 0) >= 0.05:
            assert abs(r.Percentage - exact[(r.Feature_Name, r.Feature_Value)]) <= 0.03
    assert set(units.values()) == {1000}


def test_weekly_drift_links_consecutive_weeks(spark, sf0001):
    rows = delivered.weekly_drift(spark, sf0001).collect()
    share = {(r.Week, r.Feature_Value): r.Percentage for r in rows}
    assert all(r.Week.weekday() == 0 for r in rows)
    for r in rows:
        previous = share.get((r.Week - dt.timedelta(days=7), r.Feature_Value))
        assert r.Previous_Percentage == previous
        if previous is None or r.Percentage is None:
            assert r.Change is None
        else:
            assert r.Change == pytest.approx(r.Percentage - previous)


def test_distinct_counts_in_sql_do_not_double_the_rows(spark):
    spark.createDataFrame([("1", "a", "x", 1), ("1", "a", "y", 2)], "Id string, A string, B string, N int").createOrReplaceTempView("few_rows")
    totals = feature_totals_sql(spark, "few_rows", ["A", "B"], {"A": "COUNT(DISTINCT Id)", "B": "SUM(N)"})
    assert sorted(tuple(r) for r in totals.collect()) == [("A", "a", 1), ("B", "x", 1), ("B", "y", 2)]
    assert "Expand" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_sql_totals_group_by_value_before_name(spark):
    spark.createDataFrame([("1", "a", "x", 1)], "Id string, A string, B string, N int").createOrReplaceTempView("few_rows")
    totals = feature_totals_sql(spark, "few_rows", ["A", "B"], {"A": "COUNT(Id)", "B": "SUM(N)"})
    assert totals.columns == ["Feature_Name", "Feature_Value", "Total"]
    assert "Aggregate [Feature_Value#" in totals._jdf.queryExecution().optimizedPlan().toString()
