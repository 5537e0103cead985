"""DuckDB statements that state what the reports return, for testing them.

Each report with a SQL statement carries it as a top-level constant beside its
code.  The statements run over views named after the input tables and are
written independently of the Spark plans: the apportioning here ranks the
relative errors ``rem / (U*T)`` by their exact decimal expansion (four chunks
of 15 digits in 128-bit integers), which separates any two different
fractions whose denominators fit the data.
"""

from __future__ import annotations

from collections.abc import Sequence

_DIGITS = "1000000000000000"


def apportioned(
    source: str,
    group: Sequence[str],
    values: Sequence[str],
    units: int = 1000,
    order: str = "relative",
) -> str:
    """CTEs ending in ``apportioned``: every input row of ``source`` (with
    columns ``group..., values..., Total``) plus ``s, base, rem, err, rn, k,
    units, pct, n_rows``."""
    g = ", ".join(group) if group else "1"
    part = f"PARTITION BY {g}"
    if order == "relative":
        err_order = "e1 DESC NULLS LAST, e2 DESC NULLS LAST, e3 DESC NULLS LAST, e4 DESC NULLS LAST"
    else:
        err_order = "rem DESC NULLS LAST"
    value_order = ", ".join(f"{v} ASC NULLS LAST" for v in values)
    return f"""
src AS ({source}),
scaled AS (
  SELECT *, CAST(Total AS HUGEINT) * {units} AS x,
         SUM(CAST(Total AS HUGEINT)) OVER ({part}) AS s,
         COUNT(*) OVER ({part}) AS n_rows
  FROM src
),
parts AS (
  SELECT *, (Total IS NOT NULL AND s IS NOT NULL AND s <> 0) AS ok,
         CASE WHEN Total IS NOT NULL AND s IS NOT NULL AND s <> 0 THEN x // s END AS base,
         CASE WHEN Total IS NOT NULL AND s IS NOT NULL AND s <> 0 THEN x % s END AS rem
  FROM scaled
),
d1 AS (
  SELECT *, CASE WHEN ok AND Total <> 0 THEN (rem * {_DIGITS}) // x WHEN ok THEN 0 END AS e1,
            CASE WHEN ok AND Total <> 0 THEN (rem * {_DIGITS}) % x ELSE 0 END AS r1
  FROM parts
),
d2 AS (
  SELECT *, CASE WHEN ok AND Total <> 0 THEN (r1 * {_DIGITS}) // x WHEN ok THEN 0 END AS e2,
            CASE WHEN ok AND Total <> 0 THEN (r1 * {_DIGITS}) % x ELSE 0 END AS r2
  FROM d1
),
d3 AS (
  SELECT *, CASE WHEN ok AND Total <> 0 THEN (r2 * {_DIGITS}) // x WHEN ok THEN 0 END AS e3,
            CASE WHEN ok AND Total <> 0 THEN (r2 * {_DIGITS}) % x ELSE 0 END AS r3
  FROM d2
),
d4 AS (
  SELECT *, CASE WHEN ok AND Total <> 0 THEN (r3 * {_DIGITS}) // x WHEN ok THEN 0 END AS e4
  FROM d3
),
ranked AS (
  SELECT *,
         ROW_NUMBER() OVER ({part} ORDER BY {err_order}, Total DESC NULLS LAST, {value_order}) AS rn,
         {units} - SUM(base) OVER ({part}) AS k,
         CASE WHEN ok THEN CASE WHEN Total = 0 THEN 0.0
                                ELSE CAST(rem AS DOUBLE) / CAST(x AS DOUBLE) END END AS err
  FROM d4
),
apportioned AS (
  SELECT *, CAST(base + CASE WHEN rn <= k THEN 1 ELSE 0 END AS BIGINT) AS units,
         CAST(base + CASE WHEN rn <= k THEN 1 ELSE 0 END AS DOUBLE) / {units} AS pct
  FROM ranked
)"""


FEATURE_LONG = """
SELECT 'Feature_A' AS Feature_Name, Feature_A AS Feature_Value, Id, N FROM feature_table
UNION ALL SELECT 'Feature_B', Feature_B, Id, N FROM feature_table
UNION ALL SELECT 'Feature_C', Feature_C, Id, N FROM feature_table
UNION ALL SELECT 'Feature_D', Feature_D, Id, N FROM feature_table
UNION ALL SELECT 'Feature_E', Feature_E, Id, N FROM feature_table
UNION ALL SELECT 'Feature_F', Feature_F, Id, N FROM feature_table
UNION ALL SELECT 'Feature_G', Feature_G, Id, N FROM feature_table
UNION ALL SELECT 'Feature_H', Feature_H, Id, N FROM feature_table
"""

RULE_TOTALS = f"""
SELECT l.Feature_Name, l.Feature_Value,
       CAST(CASE r.Rule WHEN 'sum' THEN SUM(l.N)
                        WHEN 'count' THEN COUNT(l.Id)
                        ELSE COUNT(DISTINCT l.Id) END AS BIGINT) AS Total
FROM ({FEATURE_LONG}) l JOIN total_rules r ON l.Feature_Name = r.Feature_Name
GROUP BY l.Feature_Name, l.Feature_Value, r.Rule
"""
