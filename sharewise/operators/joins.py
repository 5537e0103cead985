"""Attaching per-group figures (grand totals, deficits, cut-offs) to rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    *,
    bounded: bool,
    how: str = "inner",
) -> DataFrame:
    """Null-safe equi-join of ``rows`` with a table holding one row per group.

    ``bounded`` means the caller has proven that ``per_group`` is small (for
    example one row per feature column of the input schema); it is then
    broadcast and ``rows`` is never shuffled.  Otherwise no hint is given:
    adaptive execution measures ``per_group`` at run time, broadcasts it when it
    is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and falls back to
    a sort-merge join whose skewed partitions it splits.
    """
    renamed = per_group
    for i, key in enumerate(keys):
        renamed = renamed.withColumnRenamed(key, f"_join_key{i}")
    if bounded:
        renamed = F.broadcast(renamed)
    if keys:
        cond = reduce(
            lambda a, b: a & b,
            [F.col(k).eqNullSafe(F.col(f"_join_key{i}")) for i, k in enumerate(keys)],
        )
        out = rows.join(renamed, cond, how)
    else:
        # One group: its figures become scalar subqueries, each evaluated
        # once, rather than a join.
        return rows.withColumns({c: per_group.select(c).scalar() for c in per_group.columns})
    return out.drop(*[f"_join_key{i}" for i in range(len(keys))])
