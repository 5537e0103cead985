"""Releases, lasting changes of shares and weighted samples, on rows made up here."""

import datetime as dt
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from sharewise.jobs import releases
from sharewise.jobs.breaks import segment_starts, share_breaks
from sharewise.jobs.releases import publish_release
from sharewise.jobs.samples import share_errors, weighted_sample

START = dt.datetime(2026, 9, 1)
RULES = {"Feature_A": "sum", "Feature_B": "count"}


def hour(h):
    return START + dt.timedelta(hours=h)


def delivered(spark, deliveries):
    rows = [(name, i, at, line) for name, at, lines in deliveries for i, line in enumerate(lines, 1) if line is not None]
    return spark.createDataFrame(rows, "source_file string, line_no long, landed_at timestamp, line string")


DELIVERIES = [
    ("resent", hour(1), ["1, x, 5", "2, y, 3"]),
    ("resent", hour(5), ["1, x, 7"]),  # cut off: its note says 2 lines
    ("plain", hour(1), ["1, x, u, 2", "2, , u, oops"]),
    ("short", hour(1), ["1, z, 9"]),
    ("narrow", hour(1), ["1, 9"]),
    ("headless", hour(1), [None, "1, z, 9"]),
    ("long", hour(1), ["1, z, 9", "1, z, 9"]),
    ("wide", hour(1), [", ".join(["1"] * 29)]),
]
NOTES = [("resent", hour(0), "S", 2), ("resent", hour(4), "S", 2), ("plain", hour(0), "S", None), ("short", hour(0), "S", 3), ("long", hour(0), "S", 1)]


def test_a_release_leaves_out_unsound_deliveries(spark, scratch_dir):
    notes = spark.createDataFrame(NOTES, "source_file string, sent_at timestamp, sender string, lines long")
    folder = os.path.join(scratch_dir, "release")
    report = publish_release(delivered(spark, DELIVERIES), notes, RULES, folder)
    expected = {
        ("Feature_A", "x", 7, 0.7),
        ("Feature_A", "y", 3, 0.3),
        ("Feature_A", None, None, None),
        ("Feature_B", "u", 2, 1.0),
    }
    assert {tuple(r) for r in report.collect()} == expected
    held_back = spark.read.parquet(f"{folder}/held-back").collect()
    assert {r.source_file: r.Reason for r in held_back} == {
        "short": "lines missing", "narrow": "no feature", "headless": "no first line", "long": "too many lines", "wide": "too many features"
    }
    problems = spark.read.parquet(f"{folder}/problem-lines").collect()
    assert [tuple(r) for r in problems] == [("plain", 2, "bad_measure")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publish_release(delivered(spark, DELIVERIES), notes, RULES, folder)
    # Deliveries that were not chosen don't count.
    chosen = delivered(spark, [DELIVERIES[0], DELIVERIES[2]])
    assert {tuple(r) for r in publish_release(chosen, notes, RULES, os.path.join(scratch_dir, "again")).collect()} == expected


def test_a_broken_report_is_not_released(spark, scratch_dir, monkeypatch):
    notes = spark.createDataFrame([], "source_file string, sent_at timestamp, sender string, lines long")
    right = releases.apportion
    monkeypatch.setattr(releases, "apportion", lambda *a, **k: right(*a, **k).where("Feature_Value = 'x'"))
    with pytest.raises(ValueError, match="Feature_A"):
        publish_release(delivered(spark, DELIVERIES[:1]), notes, RULES, os.path.join(scratch_dir, "release"))
    assert not os.path.exists(os.path.join(scratch_dir, "release", "report"))


def test_segments_equal_trying_all_cuts():
    pick = random.Random(9)
    cut = 0
    for _ in range(60):
        rise, days = pick.choice([0, 0.2, 0.5]), pick.choice([5, 13, 14, 17, 22])
        shares = np.array([pick.choice([0.1, 0.2, 0.3]) + rise * (at > 7) for at in range(days)])
        n = len(shares)
        price = 4 * np.square(np.diff(shares)).mean() / 2 * math.log(n)
        options = []
        for cuts in range(3):
            for starts in combinations(range(1, n), cuts):
                parts = np.split(shares, starts)
                if not starts or min(map(len, parts)) >= 7:
                    cost = sum(np.square(part - part.mean()).sum() for part in parts) + cuts * price
                    options.append((round(cost, 9), cuts, starts))
        best = list(min(options)[2])
        assert segment_starts(shares) == best
        cut += bool(best)
    assert 5 < cut < 55
    assert segment_starts(np.full(40, 1 / 3)) == []


def test_a_new_channel_is_found(spark):
    rows = []
    for day in range(30):
        for i in range(12):
            channel = "pickup" if day >= 18 and i < 4 else None if i % 2 else "web"
            rows.append((f"{day}-{i}", hour(24 * day + i), "update" if i % 5 else "insert", "same", channel, 1))
        rows.append((f"{day}-x", hour(24 * day), "delete", None, None, None))
    rows += rows[:40]
    random.Random(1).shuffle(rows)
    changes = spark.createDataFrame(rows, "Id string, changed_at timestamp, op string, A string, B string, N int")
    found = {tuple(r)[:3]: (r.Share_Before, r.Share_After) for r in share_breaks(changes, ["A", "B"]).collect()}
    opened = hour(24 * 18).date()
    assert set(found) == {("B", value, opened) for value in ("pickup", "web", None)}
    assert found["B", "pickup", opened] == pytest.approx((0, 1 / 3))


def test_sample_keeps_the_counts_of_both_features(spark):
    pick = random.Random(2)
    rows = [(str(i), pick.choice(["p", "p", "q", None]), pick.choice("uvw"), pick.choice("kkl"), i % 7) for i in range(4000)]
    rows += [("rare", "r", "u", None, None)] * 2
    table = spark.createDataFrame(rows, "Id string, A string, B string, C string, N int").repartition(3)
    sample = weighted_sample(table, ["A", "B"])
    drawn = sample.collect()
    pairs = {r[1:3] for r in rows}
    assert 0.01 * len(rows) <= len(drawn) <= 0.02 * len(rows) + len(pairs)
    assert not Counter(tuple(r)[:-1] for r in drawn) - Counter(rows)
    for at in (1, 2):
        weights = Counter()
        for r in drawn:
            weights[r[at]] += r.Weight
        assert weights == pytest.approx(Counter(r[at] for r in rows))
    (error,) = share_errors(table, sample, ["C"]).collect()
    share = lambda rows, value, weight: sum(weight(r) for r in rows if r[3] == value) / sum(map(weight, rows))
    off = lambda weight: max(abs(share(drawn, v, weight) - share(rows, v, lambda r: 1)) for v in ("k", "l", None))
    assert (error.Plain, error.Weighted) == pytest.approx((off(lambda r: 1), off(lambda r: r.Weight)))
    assert error.Weighted < 4 / math.sqrt(len(drawn))
