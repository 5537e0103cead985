"""Exact integer arithmetic for apportioning shares.

Totals are 64-bit integers, but a feature's grand total and ``units * Total``
can exceed 64 bits, so both are carried as ``decimal(38,0)``.  Floors and
remainders use exact decimal ``div`` / ``%``; nothing is derived from a rounded
floating-point share (``int(1000 * 0.29)`` would give 289, not 290).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

# Largest unit count for which the error ranking stays exact: the fractional
# part r/base (base <= units) must survive a 6-digit decimal division and a
# double division without two different fractions colliding.
MAX_UNITS = 1_000_000


def exact(col: Column) -> Column:
    return col.cast(EXACT)


def int_div(a: str, b: str) -> Column:
    """Exact floor division of two non-negative decimal columns, as bigint."""
    return F.expr(f"`{a}` div `{b}`")
