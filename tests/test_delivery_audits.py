"""Audits of delivered files (refused files, redelivery changes) and the
monthly report, on delivered lines the tests build."""

import csv
import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from sharewise.jobs import delivered
from tests.brute import brute_steps

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 9, 30, 23, 0, tzinfo=UTC)
T1 = dt.datetime(2026, 10, 2, 8, 0, tzinfo=UTC)
T2 = dt.datetime(2026, 10, 5, 8, 0, tzinfo=UTC)
T3 = dt.datetime(2026, 11, 1, 0, 0, tzinfo=UTC)

WIDE = ", ".join(["1"] + [f"v{i}" for i in range(28)] + ["5"])

# Made-up deliveries: (source_file, line_no, landed_at, line).
LINES = [
    # 28 features: refused.
    ("wide.csv", 1, T1, WIDE),
    ("wide.csv", 2, T1, WIDE),
    ("wide.csv", 3, T1, ""),
    # Id and measure only: no features, refused.
    ("bare.csv", 1, T0, "1, 5"),
    # Latest delivery lacks line 1: no width, refused; the earlier one was fine.
    ("headless.csv", 1, T0, "1, FA-1, FB-1, FC-1, 3"),
    ("headless.csv", 2, T2, "2, FA-2, FB-2, FC-2, 4"),
    ("headless.csv", 3, T2, "3, FA-2, FB-2, FC-2, 4"),
    # A quoted comma does not widen the file: accepted.
    ("quoted.csv", 1, T0, '4, "FA-1, x", FB-1, FC-1, 2'),
    # Refused first, then redelivered readable: accepted and a correction.
    ("redone.csv", 1, T0, WIDE),
    ("redone.csv", 1, T3, "5, FA-3, FB-1, FC-3, 7"),
    # Three deliveries; the latest two differ at lines 2 (changed) and 4 (added).
    ("fixed.csv", 1, T0, "6, FA-9, FB-9, FC-9, 1"),
    ("fixed.csv", 1, T1, "6, FA-1, FB-1, FC-1, 1"),
    ("fixed.csv", 2, T1, "7, FA-1, FB-2, FC-1, 2"),
    ("fixed.csv", 3, T1, "8, FA-2, FB-2, FC-2, "),
    ("fixed.csv", 1, T2, "6, FA-1, FB-1, FC-1, 1"),
    ("fixed.csv", 2, T2, "7, FA-1, FB-2, FC-1, 20"),
    ("fixed.csv", 3, T2, "8, FA-2, FB-2, FC-2, "),
    ("fixed.csv", 4, T2, "9, FA-2, FB-1, FC-2, 3"),
    # A late copy: the redelivery repeats the file exactly.
    ("copy.csv", 1, T1, "10, FA-1, FB-3, FC-1, 2"),
    ("copy.csv", 2, T1, "10, FA-4, FB-3, FC-4, oops"),
    ("copy.csv", 1, T3, "10, FA-1, FB-3, FC-1, 2"),
    ("copy.csv", 2, T3, "10, FA-4, FB-3, FC-4, oops"),
    # Shrunk: the redelivery drops line 3 and blanks line 2.
    ("shrunk.csv", 1, T0, "11, FA-1, FB-1, FC-1, 1"),
    ("shrunk.csv", 2, T0, "12, FA-1, FB-4, FC-1, 1"),
    ("shrunk.csv", 3, T0, "13, FA-5, FB-4, FC-5, 1"),
    ("shrunk.csv", 1, T2, "11, FA-1, FB-1, FC-1, 1"),
    ("shrunk.csv", 2, T2, ""),
    # First landed in November, delivered once; the month starts at 00:00 UTC.
    ("late.csv", 1, T3, "14, FA-1, FB-5, FC-1, 4"),
    ("late.csv", 2, T3, "15, FA-1, FB-5, , 4"),
    # A zero measure: its summed feature has no shares.
    ("zero.csv", 1, T1, "16, FA-6, FB-6, FC-6, 0"),
]

RULES = [("Feature_A", "sum"), ("Feature_B", "count_distinct"), ("Feature_C", "count")]
LINE_SCHEMA = "source_file string, line_no bigint, landed_at timestamp, line string"
RULE_SCHEMA = "Feature_Name string, Rule string"


def _epoch(ts):
    """Seconds since the epoch of a collected timestamp (naive local time)."""
    return ts.timestamp()


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(LINES, LINE_SCHEMA).write.parquet(os.path.join(path, "input_lines.parquet"))
    spark.createDataFrame(RULES, RULE_SCHEMA).write.parquet(os.path.join(path, "total_rules.parquet"))
    return path


def test_refused_files(spark, folder):
    got = {r.source_file: r for r in delivered.refused_files(spark, folder).collect()}
    assert set(got) == {"wide.csv", "bare.csv", "headless.csv"}
    wide = got["wide.csv"]
    assert (wide.N_Fields, wide.N_Features, wide.Lines, wide.Deliveries) == (30, 28, 3, 1)
    assert _epoch(wide.First_Landed_At) == _epoch(wide.Landed_At) == T1.timestamp()
    bare = got["bare.csv"]
    assert (bare.N_Fields, bare.N_Features, bare.Lines, bare.Deliveries) == (2, 0, 1, 1)
    headless = got["headless.csv"]
    assert (headless.N_Fields, headless.N_Features, headless.Lines, headless.Deliveries) == (None, None, 2, 2)
    assert (_epoch(headless.First_Landed_At), _epoch(headless.Landed_At)) == (T0.timestamp(), T2.timestamp())


def test_refused_files_leave_no_rows_in_reports(spark, folder):
    refused = {r.source_file for r in delivered.refused_files(spark, folder).collect()}
    reported = {r.source_file for r in delivered.per_file_report(spark, folder).collect()}
    assert not refused & reported
    assert {"quoted.csv", "redone.csv", "fixed.csv", "copy.csv", "shrunk.csv", "late.csv", "zero.csv"} <= reported


def test_redelivery_changes(spark, folder):
    got = {r.source_file: r.asDict() for r in delivered.redelivery_changes(spark, folder).collect()}
    assert set(got) == {"headless.csv", "redone.csv", "fixed.csv", "copy.csv", "shrunk.csv"}
    keys = ["Deliveries", "Previous_Lines", "Lines", "Changed_Lines", "Added_Lines", "Removed_Lines",
            "First_Changed_Line", "Last_Changed_Line", "Late_Copy"]
    expect = {
        "headless.csv": (2, 1, 2, 0, 2, 1, 1, 3, False),
        "redone.csv": (2, 1, 1, 1, 0, 0, 1, 1, False),
        "fixed.csv": (3, 3, 4, 1, 1, 0, 2, 4, False),
        "copy.csv": (2, 2, 2, 0, 0, 0, None, None, True),
        "shrunk.csv": (2, 3, 2, 1, 0, 1, 2, 3, False),
    }
    for name, values in expect.items():
        assert tuple(got[name][k] for k in keys) == values, name
    fixed = got["fixed.csv"]
    assert (_epoch(fixed["Previous_Landed_At"]), _epoch(fixed["Landed_At"])) == (T1.timestamp(), T2.timestamp())


def _fields(line):
    return [f or None for f in next(csv.reader([line], skipinitialspace=True))]


def _parse(line, width):
    fields = _fields(line)
    features = (fields[1 : 1 + width] + [None] * width)[:width]
    measure = fields[width + 1] if len(fields) > width + 1 else None
    try:
        n = int(measure) if measure is not None else None
    except ValueError:
        n = None
    return fields[0], features, n


def _first_months(lines):
    first = {}
    for f, _, at, _ in lines:
        first[f] = min(first.get(f, at), at)
    return {f: dt.date(at.year, at.month, 1) for f, at in first.items()}


def _brute_monthly(lines, rules):
    deliveries = defaultdict(dict)
    for f, no, at, line in lines:
        deliveries[f].setdefault(at, {})[no] = line
    months = _first_months(lines)
    sums, counts, ids = defaultdict(lambda: None), defaultdict(int), defaultdict(set)
    keys = set()
    for f, by_time in deliveries.items():
        latest = by_time[max(by_time)]
        if 1 not in latest:
            continue
        width = len(_fields(latest[1])) - 2
        if not 1 <= width <= 26:
            continue
        for line in latest.values():
            if line == "":
                continue
            ident, features, n = _parse(line, width)
            for i, value in enumerate(features):
                key = (months[f], f"Feature_{chr(65 + i)}", value)
                keys.add(key)
                if n is not None:
                    sums[key] = (sums[key] or 0) + n
                if ident is not None:
                    counts[key] += 1
                    ids[key].add(ident)
    totals = {}
    for key in keys:
        rule = rules[key[1]]
        totals[key] = sums[key] if rule == "sum" else counts[key] if rule == "count" else len(ids[key])
    steps = brute_steps([((m, name), v, t) for (m, name, v), t in totals.items()])
    out = set()
    for (m, name, v), t in totals.items():
        units = steps[((m, name), v)]["units"]
        out.add((m, name, v, t, None if units is None else units / 1000))
    return out


def _report_rows(df, month=False):
    lead = ["Landing_Month"] if month else []
    return {tuple(r[c] for c in [*lead, "Feature_Name", "Feature_Value", "Total", "Percentage"]) for r in df.collect()}


def test_monthly_report_matches_plain_python(spark, folder):
    got = _report_rows(delivered.monthly_report(spark, folder), month=True)
    assert got == _brute_monthly(LINES, dict(RULES))
    assert {k[0] for k in got} == {dt.date(2026, 9, 1), dt.date(2026, 10, 1), dt.date(2026, 11, 1)}


def test_each_month_is_the_all_files_report_of_its_files(spark, folder, scratch_dir):
    """A month's rows equal the all-files report over only the files that
    first landed in that month."""
    monthly = defaultdict(set)
    for m, *rest in _report_rows(delivered.monthly_report(spark, folder), month=True):
        monthly[m].add(tuple(rest))
    months = _first_months(LINES)
    for month in sorted(set(months.values())):
        subset = [row for row in LINES if months[row[0]] == month]
        path = os.path.join(scratch_dir, month.isoformat())
        spark.createDataFrame(subset, LINE_SCHEMA).write.parquet(os.path.join(path, "input_lines.parquet"))
        spark.createDataFrame(RULES, RULE_SCHEMA).write.parquet(os.path.join(path, "total_rules.parquet"))
        assert monthly[month] == _report_rows(delivered.all_files_report(spark, path)), month


def _brute_totals(lines, rules, per_file):
    """Totals per (file or None, feature, value) of the accepted files' latest deliveries."""
    deliveries = defaultdict(dict)
    for f, no, at, line in lines:
        deliveries[f].setdefault(at, {})[no] = line
    sums, counts, ids, keys = defaultdict(lambda: None), defaultdict(int), defaultdict(set), set()
    for f, by_time in deliveries.items():
        latest = by_time[max(by_time)]
        if 1 not in latest:
            continue
        width = len(_fields(latest[1])) - 2
        if not 1 <= width <= 26:
            continue
        for line in latest.values():
            if line == "":
                continue
            ident, features, n = _parse(line, width)
            for i, value in enumerate(features):
                key = (f if per_file else None, f"Feature_{chr(65 + i)}", value)
                keys.add(key)
                if n is not None:
                    sums[key] = (sums[key] or 0) + n
                if ident is not None:
                    counts[key] += 1
                    ids[key].add(ident)
    out = {}
    for key in keys:
        rule = rules[key[1]]
        out[key] = sums[key] if rule == "sum" else counts[key] if rule == "count" else len(ids[key])
    return out


def test_file_mix_distance_matches_exact_fractions(spark, folder):
    from fractions import Fraction

    rules = dict(RULES)
    per_file = _brute_totals(LINES, rules, per_file=True)
    overall = _brute_totals(LINES, rules, per_file=False)
    all_sum = defaultdict(int)
    for (_, name, _), t in overall.items():
        all_sum[name] += t or 0
    file_sum = defaultdict(int)
    file_values = defaultdict(int)
    for (f, name, _), t in per_file.items():
        file_sum[(f, name)] += t or 0
        file_values[(f, name)] += 1
    want = {}
    for (f, name), s in file_sum.items():
        if s == 0 or all_sum[name] == 0:
            want[(f, name)] = (file_values[(f, name)], None)
            continue
        values = {v for (_, n, v) in overall if n == name}
        dist = sum(
            abs(Fraction(per_file.get((f, name, v)) or 0, s) - Fraction(overall[(None, name, v)] or 0, all_sum[name]))
            for v in values
        ) / 2
        want[(f, name)] = (file_values[(f, name)], dist)
    got = {(r.source_file, r.Feature_Name): (r.Values, r.Distance) for r in delivered.file_mix_distance(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (values, dist) in want.items():
        assert got[key][0] == values, key
        if dist is None:
            assert got[key][1] is None, key
        else:
            assert abs(got[key][1] - float(dist)) < 1e-9, key
    assert got[("zero.csv", "Feature_A")] == (1, None)
    assert any(d is not None and d > 0.1 for _, d in got.values())


def _brute_file_steps():
    totals = _brute_totals(LINES, dict(RULES), per_file=True)
    return totals, brute_steps([((f, name), v, t) for (f, name, v), t in totals.items()])


def test_distinct_report_rows_across_files(spark, folder):
    totals, steps = _brute_file_steps()
    want = set()
    for (f, name, v), t in totals.items():
        units = steps[((f, name), v)]["units"]
        want.add((name, v, t, None if units is None else units / 1000))
    got = [tuple(r) for r in delivered.distinct_file_report_rows(spark, folder).collect()]
    assert len(got) == len(set(got)) < len(totals)
    assert set(got) == want


def test_per_file_summary(spark, folder):
    totals, steps = _brute_file_steps()
    parsed = {"quoted.csv": 1, "redone.csv": 1, "fixed.csv": 4, "copy.csv": 2, "shrunk.csv": 1, "late.csv": 2, "zero.csv": 1}
    want = {}
    for (f, name, v), _ in totals.items():
        step = steps[((f, name), v)]
        values = sum(1 for g, n, _ in totals if (g, n) == (f, name))
        want[f, name] = (dict(RULES)[name], values, parsed[f], step["S"], step["k"])
    got = {
        (r.source_file, r.Feature_Name): (r.Rule, r.Value_Count, r.Parsed_Rows, r.Sum_total, r.Deficit)
        for r in delivered.per_file_summary(spark, folder).collect()
    }
    assert got == want
