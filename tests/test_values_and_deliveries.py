"""Corrections, combinations, trailing ids and delivery delays against plain Python, on rows made up here."""

import datetime as dt
import os
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import combinations

from sharewise.jobs.active_ids import add_changes, trailing_ids
from sharewise.jobs.combinations import candidate_sets, count_candidates, frequent_combinations
from sharewise.jobs.corrections import suggested_values, with_shared_digits
from sharewise.jobs.senders import deliveries_with_notes
from sharewise.operators.distinct import estimated_ids, id_hash, smallest_hashes
from pyspark.sql import functions as F

START = dt.datetime(2026, 9, 1)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_corrections_equal_comparing_all_values(spark):
    pick = random.Random(6)
    values = {"FA-1", "FA-2", "fa-1 ", " ", "", "store", "Store", "stor", "storee", "stxre", "sture", "é", "é", "x", "ab", "abc"}
    for value in ("bulk-12", "online", "drive ß", "a text of 24 characters.", "one of more characters than that, " * 3):
        for _ in range(25):
            at = pick.randrange(len(value))
            values.add(value[:at] + pick.choice(["", "q", "Q ", "7"]) + value[at + pick.randrange(2) :])
    rows = [(feature, value, pick.choice([1, 2, 9, 10, 30, 300])) for feature in ("A", "B") for value in sorted(values)]
    form = lambda value: unicodedata.normalize("NFC", value).strip().lower()
    digits = lambda value: re.sub("[^0-9]", "", value)
    expected = set()
    for feature, value, n in rows:
        better = [
            (-m, other.encode(), other) for of, other, m in rows
            if of == feature and form(value) and form(other) and other != value and (
                (form(other) == form(value) and (-m, other.encode()) < (-n, value.encode()))
                or (one_apart(form(value), form(other)) and digits(form(value)) == digits(form(other)) and m >= 10 * n))
        ]
        if better:
            expected.add((feature, value, min(better)[2], n, -min(better)[0]))
    found = suggested_values(spark.createDataFrame(rows, "Feature_Name string, Feature_Value string, rows long")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20


def test_only_values_with_shared_digits_are_compared(spark):
    rows = [("A", "FA-1", 1), ("A", "FA-12", 90), ("A", "FA-2", 7), ("A", "fa 1", 40), ("B", "FA-2", 1), ("B", "store", 2), ("B", "Store ", 2), ("B", " ", 9)]
    odd = [("A", None, 30), ("B", None, 4), (None, "store", 1), (None, "Store", 50)]
    counts = spark.createDataFrame(rows + odd, "Feature_Name string, Feature_Value string, rows long")
    compared = {(r.Feature_Name, r.Feature_Value) for r in with_shared_digits(counts).collect()}
    assert compared == {("A", "FA-1"), ("A", "fa 1"), ("B", "store"), ("B", "Store "), ("B", " ")}
    assert {tuple(r) for r in suggested_values(counts).collect()} == {("A", "FA-1", "fa 1", 1, 40), ("B", "store", "Store ", 2, 2)}
    assert suggested_values(counts.limit(0)).count() == 0


def test_combinations_equal_counting_all(spark):
    pick = random.Random(7)
    rows = [(pick.choice("aab"), pick.choice(["x", None, "y"]), pick.choice("pqrst"), str(i)) for i in range(120)]
    rows = [(a, b, a if i % 3 else c, d) for i, (a, b, c, d) in enumerate(rows)]
    counts = Counter(combo for row in rows for size in (1, 2, 3, 4) for combo in combinations(zip("ABCD", row), size))
    expected = {}
    for combo, n in counts.items():
        if len(combo) > 1 and n * 20 >= len(rows):
            chance = 1
            for part in combo:
                chance *= Fraction(counts[(part,)], len(rows))
            expected[tuple(zip(*combo))] = (n, float(Fraction(n, len(rows)) / chance))
    found = frequent_combinations(spark.createDataFrame(rows, "A string, B string, C string, D string"), list("DBCA"), Fraction(1, 20)).collect()
    assert {(tuple(r.Features), tuple(r.Values)): r.Rows for r in found} == {key: n for key, (n, _) in expected.items()}
    assert all(abs(r.Lift - expected[tuple(r.Features), tuple(r.Values)][1]) < 1e-9 for r in found) and len(found) == len(expected)


def test_combinations_are_counted_only_where_all_parts_are_frequent(spark):
    known = {(0,): [(1,), (2,)], (1,): [(3,)], (2,): [(4,), (5,)], (0, 1): [(2, 3)], (0, 2): [(2, 4), (2, 5)], (1, 2): [(3, 5)]}
    assert candidate_sets(known, 3) == [(0, 1, 2)]
    assert candidate_sets({s: found for s, found in known.items() if s != (1, 2)}, 3) == []
    rows = [(2, 3, 5, 7), (2, 3, 4, 1), (1, 3, 5, 1), (2, None, 5, 1), (2, 3, 5, 2)]
    baskets = spark.createDataFrame(rows, "a int, b int, c int, rows long").coalesce(1)
    assert [tuple(r) for r in count_candidates(baskets, known, [(0, 1, 2)], 6).collect()] == [(0, 5, 9)]


def test_trailing_ids_with_late_and_repeated_changes(spark, scratch_dir):
    pick, path = random.Random(8), os.path.join(scratch_dir, "days")
    rows = [(pick.choice([None, *map(str, range(40))]), START + dt.timedelta(days=pick.choice([0, 1, 2, 9, 33]), hours=pick.randrange(24))) for _ in range(200)]
    for part in (rows[:120], rows[100:], rows[:5]):
        add_changes(spark.createDataFrame(part, "Id string, changed_at timestamp"), path)
    found = {r.Day: tuple(r)[1:] for r in trailing_ids(spark, path).collect()}
    days = [(START + dt.timedelta(days=day)).date() for day in range(34)]
    ids = lambda day, back: len({key for key, at in rows if key and 0 <= (day - at.date()).days < back})
    assert found == {day: tuple(float(ids(day, back)) for back in (1, 7, 28)) for day in days}


def test_many_ids_are_estimated_closely(spark):
    ids = spark.range(300_000).select((F.col("id") % 100_000).cast("string").alias("id"))
    summary = smallest_hashes(ids.select(F.lit(1).alias("part"), id_hash(F.col("id")).alias("hash")), ["part"])
    assert summary.count() == 16_384
    assert abs(estimated_ids(summary, ["part"]).first().ids / 100_000 - 1) < 0.04


def test_notes_in_force(spark):
    hour = lambda h: START + dt.timedelta(hours=h)
    lines = [("a", hour(h), n) for h, n in ((1, 2), (5, 1), (6, 3), (9, 1))] + [("b", hour(2), 1)]
    notes = [("a", hour(1), "S1", 2), ("a", hour(4), "S2", None), ("a", hour(8.5), "S1", 1), ("b", hour(3), "S1", 1), ("c", hour(0), "S1", 1)]
    found = deliveries_with_notes(
        spark.createDataFrame([(f, at) for f, at, n in lines for _ in range(n)], "source_file string, landed_at timestamp"),
        spark.createDataFrame(notes, "source_file string, sent_at timestamp, sender string, lines long"),
    ).collect()
    assert {tuple(r) for r in found} == {
        ("a", hour(1), "S1", hour(1), 2, 2, 0.0, False),
        ("a", hour(5), "S2", hour(4), None, 1, 3600.0, False),
        ("a", hour(6), "S2", hour(4), None, 3, 7200.0, True),
        ("a", hour(9), "S1", hour(8.5), 1, 1, 1800.0, False),
        ("b", hour(2), None, None, None, 1, None, None),
    }
