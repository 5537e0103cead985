"""Reports by sender, month-end comparisons and feature dependencies, on rows made up here."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from sharewise.jobs import row_changes, senders

UTC = dt.timezone.utc
EARLY, LATE = dt.datetime(2026, 9, 1, tzinfo=UTC), dt.datetime(2026, 9, 3, tzinfo=UTC)

LINES = [
    ("a.csv", 1, EARLY, "1, x, 5"),
    ("a.csv", 1, LATE, "1, x, 3"),
    ("a.csv", 2, LATE, ", y, oops"),  # two problems, one line
    ("b.csv", 1, EARLY, "2, x, 1"),
    ("b.csv", 2, EARLY, ""),
    ("narrow.csv", 1, EARLY, "1, 5"),
    ("unknown.csv", 1, EARLY, "3, z, 2"),
    ("free.csv", 1, EARLY, "3, z, 2"),
]
NOTES = [
    ("a.csv", LATE, "S1", 3),
    ("a.csv", EARLY, "S2", 1),
    ("b.csv", LATE, "S1", 1),
    ("narrow.csv", EARLY, "S3", 1),
    ("free.csv", EARLY, "S2", None),
    ("lost.csv", EARLY, "S4", 9),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "input_lines": (LINES, "source_file string, line_no bigint, landed_at timestamp, line string"),
        "delivery_notes": (NOTES, "source_file string, sent_at timestamp, sender string, lines bigint"),
        "total_rules": ([(f"Feature_{x}", r) for x, r in zip("ABCDE", ["sum", "count", "sum", "sum", "count_distinct"])], "Feature_Name string, Rule string"),
        "feature_changes": (changes(), "Id string, changed_at timestamp, op string, Feature_A string, Feature_B string, Feature_C string, Feature_D string, Feature_E string, N int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def changes():
    pick = random.Random(5)
    rows = []
    for i in range(300):
        at = dt.datetime(2026, 9, 1, tzinfo=UTC) + dt.timedelta(hours=9 * i)
        op = pick.choice(["insert", "update", "update", "delete"])
        values = [None] * 6 if op == "delete" else [pick.choice(["p", "q", None]) for _ in range(5)] + [pick.randrange(9)]
        rows.append((str(pick.randrange(25)), at, op, *values))
    rows += rows[:20]
    pick.shuffle(rows)
    return rows


def test_announced_files(spark, folder):
    got = {r.source_file: tuple(r)[1:] for r in senders.announced_files(spark, folder).collect()}
    assert got == {
        "a.csv": ("S1", 3, 2, "short"),
        "b.csv": ("S1", 1, 2, "long"),
        "narrow.csv": ("S3", 1, 1, "complete"),
        "unknown.csv": (None, None, 1, "unannounced"),
        "free.csv": ("S2", None, 1, "uncounted"),
        "lost.csv": ("S4", 9, None, "missing"),
    }


def test_announced_files_equal_their_sql(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with duckdb.connect() as db:
        for name in ("delivery_notes", "input_lines"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
        expected = db.execute(senders.ANNOUNCED_FILES_SQL).fetchall()
    assert sorted(map(tuple, senders.announced_files(spark, tables).collect())) == sorted(expected)


def test_sender_quality(spark, folder):
    got = {r.sender: tuple(r)[1:] for r in senders.sender_quality(spark, folder).collect()}
    assert got == {
        "S1": (2, 1, 0, 4, 2, 0.5),
        "S2": (1, 0, 0, 1, 0, 0.0),
        "S3": (1, 0, 1, 0, 0, None),
        None: (1, 0, 0, 1, 0, 0.0),
    }


def test_sender_reports(spark, folder):
    got = {tuple(r) for r in senders.sender_reports(spark, folder).collect()}
    assert got == {
        ("S1", "Feature_A", "x", 4, 1.0),
        ("S1", "Feature_A", "y", None, None),
        ("S2", "Feature_A", "z", 2, 1.0),
        (None, "Feature_A", "z", 2, 1.0),
    }


def test_month_end_comparison(spark, folder):
    log = sorted(set(changes()), key=lambda r: r[1])
    reports = {}
    for month in range(9, 13):
        current = {}
        for key, at, op, *values in log:
            if at.month <= month:
                current[key] = None if op == "delete" else values
        rows = [(key, v) for key, v in current.items() if v]
        for at, rule in enumerate(["sum", "count", "sum", "sum", "count_distinct"]):
            totals = Counter()
            for _, v in rows:
                totals[v[at]] += v[5] if rule == "sum" else 1
            for value, total in totals.items():
                reports[dt.date(2026, month, 1), f"Feature_{'ABCDE'[at]}", value] = total
    found = row_changes.month_end_comparison(spark, folder).collect()
    assert {(r.Month, r.Feature_Name, r.Feature_Value): r.Total for r in found if r.Total is not None} == reports
    shares = defaultdict(float)
    by_key = {(r.Month, r.Feature_Name, r.Feature_Value): r for r in found}
    for (month, name, value), r in by_key.items():
        shares[month, name] += r.Percentage or 0
        before = by_key.get((month.replace(month=month.month - 1), name, value))
        assert (r.Previous_Total, r.Previous_Percentage) == ((before.Total, before.Percentage) if before else (None, None))
        assert r.Change == (None if None in (r.Percentage, r.Previous_Percentage) else r.Percentage - r.Previous_Percentage)
    assert len(shares) == 20 and all(abs(s - 1) < 1e-9 for s in shares.values())


def test_month_end_movements(spark, folder):
    log = sorted(set(changes()), key=lambda r: r[1])
    expected, before = defaultdict(Counter), {}
    for month in range(9, 13):
        current = {}
        for key, at, op, *values in log:
            if at.month <= month:
                current[key] = None if op == "delete" else values
        current = {key: v for key, v in current.items() if v}
        for at, rule in enumerate(["sum", "count", "sum", "sum", "count_distinct"]):
            amount = lambda v: v[5] if rule == "sum" else 1
            of = lambda v: expected[dt.date(2026, month, 1), f"Feature_{'ABCDE'[at]}", v[at]]
            for key in before.keys() | current.keys():
                was, now = before.get(key), current.get(key)
                if was:
                    of(was)["Opening"] += amount(was)
                if now:
                    of(now)["Closing"] += amount(now)
                if was and now:
                    of(now)["Corrected"] += amount(now) - amount(was)
                    if was[at] != now[at]:
                        of(was)["Moved_Out"] += amount(was)
                        of(now)["Moved_In"] += amount(was)
                elif was:
                    of(was)["Removed"] += amount(was)
                else:
                    of(now)["Added"] += amount(now)
        before = current
    found = row_changes.month_end_movements(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        key: tuple(sums[m] for m in row_changes.MOVEMENTS) for key, sums in expected.items()
    }
    assert len(found) == len(expected)
    assert all(r.Opening + r.Added - r.Removed + r.Moved_In - r.Moved_Out + r.Corrected == r.Closing for r in found)
