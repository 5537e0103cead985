"""Audit reports over pre-summed totals: each step of the share rounding.

Input is ``share_totals(Feature_Name, Feature_Value, Total)``, one row per
feature value.  The number of features is not known in advance, so per-feature
figures are joined without a broadcast hint and adaptive execution chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.jobs.duckdb_sql import apportioned
from sharewise.jobs.tables import SHARE_TOTALS, read_table
from sharewise.operators.apportion import ABSOLUTE, apportion, ranking_keys, rounding_steps
from sharewise.operators.joins import attach
from sharewise.operators.ranking import positions

KEY = ["Feature_Name", "Feature_Value", "Total"]


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHARE_TOTALS).select(*KEY)


def apportion_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value's share rounded to thousandths summing to 1 per feature."""
    return apportion(_totals(spark, data_dir))


def apportion_basis_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rounding in ten-thousandths."""
    return apportion(_totals(spark, data_dir), units=10000)


def textbook_largest_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare units by largest absolute remainder (the textbook method)."""
    return apportion(_totals(spark, data_dir), method=ABSOLUTE)


def rounding_method_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values whose thousandths differ between relative and textbook rounding."""
    totals = _totals(spark, data_dir)
    ours = apportion(totals)
    textbook = apportion(totals, method=ABSOLUTE).select(
        F.col("Feature_Name").alias("_name"),
        F.col("Feature_Value").alias("_value"),
        F.col("Percentage").alias("Textbook_Percentage"),
    )
    joined = ours.join(
        textbook,
        (F.col("Feature_Name") == F.col("_name")) & F.col("Feature_Value").eqNullSafe(F.col("_value")),
    )
    return joined.filter(
        F.col("Percentage").isNotNull()
        & F.col("Textbook_Percentage").isNotNull()
        & (F.col("Percentage") != F.col("Textbook_Percentage"))
    ).select(*KEY, "Percentage", "Textbook_Percentage")


def rounding_steps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every working column of the rounding, with each value's rank."""
    steps = rounding_steps(_totals(spark, data_dir), rank_index=True)
    return steps.select(
        *KEY,
        "Sum_total",
        "Fraction",
        "Base_Units",
        "Truncated_Fraction",
        "Fractional_Error",
        "Rank_Index",
        "Deficit",
        "Units",
        "Percentage",
    )


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return ranking_keys(_totals(spark, data_dir))


def cross_join_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value row with its feature's exact grand total."""
    rows, _ = _prepared(spark, data_dir)
    return rows.select(*KEY, "Sum_total")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _prepared(spark, data_dir)
    s = F.col("Sum_total")
    fraction = F.when(F.col("_ok"), F.col("Total").cast("double") / s.cast("double"))
    return rows.select(*KEY, fraction.alias("Fraction"))


def truncate_to_units(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _prepared(spark, data_dir)
    return rows.select(*KEY, "Base_Units")


def truncated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _prepared(spark, data_dir)
    return rows.select(*KEY, (F.col("Base_Units").cast("double") / 1000).alias("Truncated_Fraction"))


def relative_truncation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _prepared(spark, data_dir)
    return rows.select(*KEY, "Fractional_Error")


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature: exact sum of its totals and its number of rows."""
    totals = _totals(spark, data_dir)
    return totals.groupBy("Feature_Name").agg(
        F.sum(F.col("Total").cast("decimal(38,0)")).alias("Sum_total"),
        F.count(F.lit(1)).alias("Value_Rows"),
    )


def rounding_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: the sum of truncated units and the spare units left."""
    rows, _ = _prepared(spark, data_dir)
    per = rows.groupBy("Feature_Name").agg(F.sum("Base_Units").alias("Base_Sum"))
    return per.select(
        "Feature_Name",
        F.col("Base_Sum").cast("bigint").alias("Base_Sum"),
        (F.lit(1000) - F.col("Base_Sum")).cast("bigint").alias("Deficit"),
    )


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: distinct values with and without the null value."""
    totals = _totals(spark, data_dir)
    distinct = totals.select("Feature_Name", "Feature_Value").distinct()
    return distinct.groupBy("Feature_Name").agg(
        F.count(F.lit(1)).alias("Value_Count"),
        F.count("Feature_Value").alias("Non_Null_Values"),
    )


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, keys = _prepared(spark, data_dir)
    return positions(rows, ["Feature_Name"], keys, "Rank_Index")


def ordered_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each value in its feature's spare-unit ranking."""
    return _ranked(spark, data_dir).select(*KEY, "Rank_Index")


def sort_error_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spare-unit ranking: largest relative error first, 1-based."""
    ranked = _ranked(spark, data_dir)
    return ranked.select(*KEY, "Fractional_Error", (F.col("Rank_Index") + 1).alias("Position"))


def sort_error_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact reverse of the spare-unit ranking, 1-based."""
    ranked = _ranked(spark, data_dir)
    sizes = _totals(spark, data_dir).groupBy("Feature_Name").agg(F.count(F.lit(1)).alias("_rows"))
    joined = attach(ranked, sizes, ["Feature_Name"], bounded=False)
    return joined.select(*KEY, (F.col("_rows") - F.col("Rank_Index")).alias("Reverse_Position"))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounding_steps(_totals(spark, data_dir))


def top_k_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that receive a spare unit."""
    steps = _steps(spark, data_dir)
    return steps.filter(F.col("Units") > F.col("Base_Units")).select(*KEY, "Base_Units", "Units")


def bottom_k_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that keeps its truncated units, null totals included."""
    steps = _steps(spark, data_dir)
    won = F.coalesce(F.col("Units") > F.col("Base_Units"), F.lit(False))
    return steps.filter(~won).select(*KEY, "Units")


def award_spare_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir).select(*KEY, "Units")


def units_to_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir).select(*KEY, "Percentage", "Units")


# DuckDB statements over a view `share_totals`, stating what each report returns.
_SHARES = apportioned(
    "SELECT Feature_Name, Feature_Value, Total FROM share_totals", ["Feature_Name"], ["Feature_Value"]
)
_KEY_SQL = "Feature_Name, Feature_Value, Total"

APPORTIONED_SHARES_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, pct AS Percentage FROM apportioned"

BASIS_POINT_SHARES_SQL = (
    "WITH "
    + apportioned(
        "SELECT Feature_Name, Feature_Value, Total FROM share_totals",
        ["Feature_Name"],
        ["Feature_Value"],
        units=10000,
    )
    + f" SELECT {_KEY_SQL}, pct AS Percentage FROM apportioned"
)

_TEXTBOOK = apportioned(
    "SELECT Feature_Name, Feature_Value, Total FROM share_totals",
    ["Feature_Name"],
    ["Feature_Value"],
    order="absolute",
)

TEXTBOOK_SHARES_SQL = f"WITH {_TEXTBOOK} SELECT {_KEY_SQL}, pct AS Percentage FROM apportioned"

ROUNDING_METHOD_DIFF_SQL = f"""
WITH ours AS ({APPORTIONED_SHARES_SQL}), textbook AS ({TEXTBOOK_SHARES_SQL})
SELECT o.Feature_Name, o.Feature_Value, o.Total, o.Percentage, t.Percentage AS Textbook_Percentage
FROM ours o JOIN textbook t
  ON o.Feature_Name = t.Feature_Name AND o.Feature_Value IS NOT DISTINCT FROM t.Feature_Value
WHERE o.Percentage IS NOT NULL AND t.Percentage IS NOT NULL AND o.Percentage <> t.Percentage
"""

ROUNDING_STEPS_SQL = f"""WITH {_SHARES}
SELECT {_KEY_SQL}, CAST(s AS DECIMAL(38,0)) AS Sum_total,
       CASE WHEN ok THEN CAST(Total AS DOUBLE) / CAST(s AS DOUBLE) END AS Fraction,
       CAST(base AS BIGINT) AS Base_Units, CAST(base AS DOUBLE) / 1000 AS Truncated_Fraction,
       err AS Fractional_Error, rn - 1 AS Rank_Index, CAST(k AS BIGINT) AS Deficit,
       units AS Units, pct AS Percentage
FROM apportioned"""

CROSS_JOIN_GRAND_TOTAL_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, CAST(s AS DECIMAL(38,0)) AS Sum_total FROM apportioned"

SHARE_OF_TOTAL_SQL = (
    f"WITH {_SHARES} SELECT {_KEY_SQL}, "
    "CASE WHEN ok THEN CAST(Total AS DOUBLE) / CAST(s AS DOUBLE) END AS Fraction FROM apportioned"
)

TRUNCATED_UNITS_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, CAST(base AS BIGINT) AS Base_Units FROM apportioned"

TRUNCATED_SHARE_SQL = (
    f"WITH {_SHARES} SELECT {_KEY_SQL}, CAST(base AS DOUBLE) / 1000 AS Truncated_Fraction FROM apportioned"
)

RELATIVE_ERROR_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, err AS Fractional_Error FROM apportioned"

GRAND_TOTAL_SQL = """
SELECT Feature_Name, CAST(SUM(CAST(Total AS HUGEINT)) AS DECIMAL(38,0)) AS Sum_total, COUNT(*) AS Value_Rows
FROM share_totals GROUP BY Feature_Name
"""

ROUNDING_DEFICIT_SQL = f"""WITH {_SHARES}
SELECT Feature_Name, CAST(SUM(base) AS BIGINT) AS Base_Sum, CAST(MAX(k) AS BIGINT) AS Deficit
FROM apportioned GROUP BY Feature_Name"""

VALUE_COUNT_SQL = """
SELECT Feature_Name,
       COUNT(DISTINCT Feature_Value) + MAX(CASE WHEN Feature_Value IS NULL THEN 1 ELSE 0 END) AS Value_Count,
       COUNT(DISTINCT Feature_Value) AS Non_Null_Values
FROM share_totals GROUP BY Feature_Name
"""

RANK_INDEX_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, rn - 1 AS Rank_Index FROM apportioned"

ERROR_ORDER_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, err AS Fractional_Error, rn AS Position FROM apportioned"

REVERSE_ERROR_ORDER_SQL = (
    f"WITH {_SHARES} SELECT {_KEY_SQL}, n_rows + 1 - rn AS Reverse_Position FROM apportioned"
)

SPARE_UNIT_WINNERS_SQL = f"""WITH {_SHARES}
SELECT {_KEY_SQL}, CAST(base AS BIGINT) AS Base_Units, units AS Units
FROM apportioned WHERE rn <= k"""

SPARE_UNIT_LOSERS_SQL = f"""WITH {_SHARES}
SELECT {_KEY_SQL}, CAST(base AS BIGINT) AS Units
FROM apportioned WHERE NOT coalesce(rn <= k, false)"""

AWARDED_UNITS_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, units AS Units FROM apportioned"

UNITS_AS_PERCENTAGE_SQL = f"WITH {_SHARES} SELECT {_KEY_SQL}, pct AS Percentage, units AS Units FROM apportioned"
