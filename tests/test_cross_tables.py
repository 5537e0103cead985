"""Balanced rounding of cross tables: every cell and margin against exact fractions."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from sharewise.jobs.typed_rows import balanced_cross_table
from sharewise.operators.cross_tables import balanced_shares


def check(rows, units):
    """Each share, row sum and column sum is the exact one rounded down or up; all add up to 1."""
    whole = sum(total or 0 for _, _, total, _ in rows)
    exact, given = defaultdict(Fraction), defaultdict(int)
    for a, b, total, share in rows:
        assert (share is None) == (total is None)
        for key in (("cell", a, b), ("row", a), ("column", b), ("all",)):
            exact[key] += Fraction(units * (total or 0), whole)
            given[key] += round((share or 0) * units)
    assert given[("all",)] == units
    for key, value in exact.items():
        assert given[key] in (value // 1, -(-value // 1)), key


def made_up(rng, kind):
    if kind == "few":
        return {(a, b): rng.randrange(50) for a in "xyz" for b in ["p", "q", None]}
    if kind == "equal":
        return {(a, b): 1 for a in range(37) for b in range(41)}
    if kind == "many small":
        return {(rng.randrange(900), rng.randrange(900)): rng.randrange(1, 9) for _ in range(4000)}
    large = {(a, b): rng.randrange(10**17, 10**18) for a in range(12) for b in range(9)}
    return large | {(rng.randrange(400), rng.randrange(300)): rng.randrange(10**15) for _ in range(1500)} | {(None, 3): None, (5, None): 0}


@pytest.mark.parametrize("kind", ["few", "equal", "many small", "mixed"])
@pytest.mark.parametrize("units", [10, 1000])
def test_cells_and_margins_are_proper_roundings(spark, kind, units):
    rng = random.Random(7)
    totals = [(None if a is None else str(a), None if b is None else str(b), t) for (a, b), t in made_up(rng, kind).items()]
    schema = "a string, b string, Total long"
    rows = balanced_shares(spark.createDataFrame(totals, schema), "a", "b", units).collect()
    assert sorted(map(repr, totals)) == sorted(repr(tuple(r)[:3]) for r in rows)
    check(rows, units)
    rng.shuffle(totals)
    again = balanced_shares(spark.createDataFrame(totals, schema).repartition(5), "a", "b", units).collect()
    assert set(again) == set(rows)


def test_nothing_to_share_and_negative_totals(spark):
    schema = "a string, b string, Total long"
    for totals in ([], [("x", "y", 0), ("x", None, None)]):
        rows = balanced_shares(spark.createDataFrame(totals, schema), "a", "b").collect()
        assert [r.Percentage for r in rows] == [None] * len(totals)
    with pytest.raises(Exception, match="negative Total"):
        balanced_shares(spark.createDataFrame([("x", "y", 5), ("x", "z", -1)], schema), "a", "b").collect()


def test_typed_rows(spark, sf001):
    rows = balanced_cross_table(spark, sf001)
    assert rows.columns == ["Feature_A", "Feature_C", "Total", "Percentage"]
    check(rows.collect(), 1000)
