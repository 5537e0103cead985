"""CSV round trip, headerless CSV reading, and parsing of delivered lines
against a plain Python parser."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from sharewise.functions.fields import field_count, split_fields
from sharewise.operators.checkpoints import materialize
from sharewise.sources.csv import read_feature_csv, read_report_csv, write_report_csv
from sharewise.sources.deliveries import delivery_files, latest_lines, line_problems, parse_lines

REPORT_SCHEMA = "Feature_Name string, Feature_Value string, Total bigint, Percentage double"

# Values that a CSV writer easily gets wrong: null against empty, blanks at
# either end, quotes, commas, a line break, other scripts.
ODD_REPORT = [
    ("Feature_A", None, 3, 0.25),
    ("Feature_A", "", 1, 0.083),
    ("Feature_A", " FA-3", 2, 0.167),
    ("Feature_A", "FA-3 ", 2, 0.167),
    ("Feature_A", 'say "hi", then', 4, 0.333),
    ("Feature_B", "two\nlines", None, None),
    ("Feature_B", "été 東京 \U0001f600", 0, 0.0),
]


def test_report_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    df = spark.createDataFrame(ODD_REPORT, REPORT_SCHEMA)
    write_report_csv(df, path, order=["Feature_Name", "Feature_Value"])
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    back = read_report_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_REPORT, key=repr)
    with pytest.raises(Exception):
        write_report_csv(df, path)


def test_headerless_csv_takes_width_from_first_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('1, FA-1, "FB-1, bulk", 5\r\n2, FA-2, FB-2, oops\r\n3, FA-3\r\n4, FA-4, FB-4, 7, 9\r\n')
    rows = read_feature_csv(spark, path)
    assert rows.columns == ["Id", "Feature_A", "Feature_B", "N"]
    got = {r.Id: (r.Feature_A, r.Feature_B, r.N) for r in rows.collect()}
    assert got["1"] == ("FA-1", "FB-1, bulk", 5)
    assert got["2"] == ("FA-2", "FB-2", None)
    assert got["3"] == ("FA-3", None, None)
    assert got["4"][:2] == ("FA-4", "FB-4")


def _fields(line):
    """Fields of a delivered line: commas outside quotes split, leading
    blanks dropped, surrounding quotes removed, empty fields null."""
    parts, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return [re.sub('"("?)', r"\1", p.lstrip(" ")) or None for p in parts]


# Lines made up for the test, with the fields they stand for.
QUOTED_LINES = {
    '2, FA"x, 3': ["2", "FAx, 3"],
    '2, "FD-2" , 3': ["2", "FD-2 ", "3"],
    '2, F"A, b"c, 3': ["2", "FA, bc", "3"],
    '2, "say ""hi"", then", 3': ["2", 'say "hi", then', "3"],
    '2, "", 3': ["2", None, "3"],
    '"2",,"a,b"': ["2", None, "a,b"],
}


def test_quoted_fields_are_read_from_left_to_right(spark):
    lines = spark.createDataFrame([(line,) for line in QUOTED_LINES], "line string")
    got = lines.select("line", split_fields(F.col("line")), field_count(F.col("line"))).collect()
    assert {row[0]: row[1] for row in got} == QUOTED_LINES
    assert {row[0]: row[2] for row in got} == {line: len(fields) for line, fields in QUOTED_LINES.items()}


def _as_int(field):
    if field is None or not re.fullmatch(r"[+-]?[0-9]+", field):
        return None
    v = int(field)
    return v if -(2**31) <= v < 2**31 else None


T0 = dt.datetime(2026, 9, 1, 8, 0, 0)
T1 = dt.datetime(2026, 9, 2, 9, 30, 0)
# Made-up deliveries with every kind of dirt the reader must handle.
LINES = [
    ("a.csv", 1, T0, "1, FA-1, FB-1, 3"),
    ("a.csv", 1, T1, "1, FA-1, FB-1, 3"),
    ("a.csv", 2, T1, "2, FA-2 , fb-2, 1.5"),
    ("a.csv", 3, T1, ""),
    ("a.csv", 4, T1, "3, FA-3"),
    ("a.csv", 5, T1, "4, FA-4, FB-4, 7, extra"),
    ("a.csv", 6, T1, ", FA-5, FB-5, 99999999999"),
    ("a.csv", 7, T1, '5, "FD-2, bulk", FB-1, -4'),
    ("a.csv", 8, T1, "6, , , "),
    ("b.csv", 1, T0, "7, FA-1, 2"),
    ("b.csv", 2, T0, "8, FA-1, n/a"),
    ("wide.csv", 1, T0, ", ".join(["9"] + [f"v{i}" for i in range(27)] + ["1"])),
]


def test_parsing_matches_plain_python(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no bigint, landed_at timestamp, line string")
    latest_at = {}
    for f, _, at, _ in LINES:
        latest_at[f] = max(at, latest_at.get(f, at))
    width = {f: len(_fields(line)) - 2 for f, no, at, line in LINES if no == 1 and at == latest_at[f]}
    want = set()
    for f, no, at, line in LINES:
        if at != latest_at[f] or line == "" or not 1 <= width[f] <= 26:
            continue
        fields = _fields(line)
        w = width[f]
        features = tuple((fields[1 : w + 1] + [None] * w)[:w])
        measure = fields[w + 1] if len(fields) > w + 1 else None
        want.add((f, no, fields[0], features, _as_int(measure)))

    parsed = parse_lines(latest_lines(lines))
    got = {(r.source_file, r.line_no, r.Id, tuple(r.Features), r.N) for r in parsed.collect()}
    assert got == want

    files = {r.source_file: (r.N_Features, r.Accepted, r.Deliveries) for r in delivery_files(lines).collect()}
    assert files == {"a.csv": (2, True, 2), "b.csv": (1, True, 1), "wide.csv": (27, False, 1)}

    problems = {(r.source_file, r.line_no, r.Problem) for r in line_problems(latest_lines(lines)).collect()}
    assert problems == {
        ("a.csv", 2, "bad_measure"),
        ("a.csv", 3, "blank"),
        ("a.csv", 4, "short"),
        ("a.csv", 5, "long"),
        ("a.csv", 6, "null_id"),
        ("a.csv", 6, "bad_measure"),
        ("a.csv", 8, "null_measure"),
        ("b.csv", 2, "bad_measure"),
    }


def test_single_file_is_written_from_sorted_parts(spark, scratch_dir, monkeypatch):
    saved = []
    monkeypatch.setattr("sharewise.sources.csv.materialize", lambda df: saved.append(materialize(df)) or saved[-1])
    path = os.path.join(scratch_dir, "sorted")
    rows = spark.range(20_000).select(
        F.lit("Feature_A").alias("Feature_Name"), F.sha2(F.col("id").cast("string"), 256).alias("Feature_Value"), F.col("id").alias("Total"), F.lit(0.0).alias("Percentage")
    )
    write_report_csv(rows.repartition(7), path, order=["Feature_Value"])
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    values = [r.Feature_Value for r in read_report_csv(spark, path).collect()]
    assert len(values) == 20_000 and values == sorted(values)
    # The order was made before the one task that writes, which only copies.
    assert len(saved) == 1 and [r.Feature_Value for r in saved[0].collect()] == values


def test_lines_are_not_moved_to_find_latest_deliveries(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no bigint, landed_at timestamp, line string")
    plan = latest_lines(lines)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
