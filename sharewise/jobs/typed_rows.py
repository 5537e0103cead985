"""Reports over the typed feature rows and the rules table.

``feature_table(Id, Feature_A..., N)`` holds the rows; ``total_rules`` says how
each feature is totalled.  The feature columns come from the schema, so the
number of per-feature groups is known on the driver and per-feature figures
are broadcast.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.functions.exact import exact
from sharewise.functions.normalize import normalized
from sharewise.jobs.duckdb_sql import FEATURE_LONG, RULE_TOTALS, apportioned
from sharewise.jobs.tables import (
    FEATURE_TABLE,
    SHARE_TOTALS,
    read_rules,
    read_table,
    typed_features,
)
from sharewise.operators.apportion import apportion, ranking_keys
from sharewise.operators.checkpoints import checkpoint_dir, materialize
from sharewise.operators.cross_tables import balanced_shares
from sharewise.operators.joins import attach
from sharewise.operators.rules import COUNT, SHIPPED_RULES, SUM, check_rules, sql_rules
from sharewise.operators.totals import NAME, VALUE, feature_totals, long_form
from sharewise.plans.distribution import REPORT_COLUMNS, feature_distribution
from sharewise.plans.sql import (
    feature_distribution_sql,
    feature_share_sql,
    feature_totals_sql,
    view_rows_sql,
)
from sharewise.sources.csv import preview, read_report_csv, write_report_csv

VIEW = "feature_rows"


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_TABLE)


def _rows_and_rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], dict[str, str]]:
    df = _rows(spark, data_dir)
    features = typed_features(df)
    rules = read_rules(spark, data_dir, features)
    check_rules(features, rules)
    return df, features, rules


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every feature value's total under its rule and its share in
    thousandths summing to 1 per feature."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    return feature_distribution(df, rules, features)


def report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report as one SQL statement over a registered view."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    df.createOrReplaceTempView(VIEW)
    return feature_distribution_sql(spark, VIEW, features, sql_rules(rules))


def shipped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the three shipped features under the shipped rules."""
    df = _rows(spark, data_dir)
    return feature_totals(df, SHIPPED_RULES, list(SHIPPED_RULES))


def rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every feature under the rule the rules table assigns it."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    return feature_totals(df, rules, features)


def rule_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same totals with each rule given as SQL aggregate text."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    df.createOrReplaceTempView(VIEW)
    return feature_totals_sql(spark, VIEW, features, sql_rules(rules))


def sum_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the measure per value of every feature."""
    df = _rows(spark, data_dir)
    features = typed_features(df)
    return feature_totals(df, {f: SUM for f in features}, features)


def count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a non-null Id per value of every feature."""
    df = _rows(spark, data_dir)
    features = typed_features(df)
    return feature_totals(df, {f: COUNT for f in features}, features)


def view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows registered as a named view and read back through SQL."""
    _rows(spark, data_dir).createOrReplaceTempView(VIEW)
    return view_rows_sql(spark, VIEW)


def feature_a_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature_A's summed measure per value over the grand total (scalar subquery)."""
    _rows(spark, data_dir).createOrReplaceTempView(VIEW)
    return feature_share_sql(spark, VIEW, "Feature_A")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found on more than one row, and how many distinct rows they carry.

    Ids are counted alone first; only the rows of repeated ids are then compared
    in full (nulls equal).
    """
    df = _rows(spark, data_dir).filter(F.col("Id").isNotNull())
    repeated = df.groupBy("Id").agg(F.count(F.lit(1)).alias("Rows")).filter(F.col("Rows") > 1)
    distinct = df.join(repeated.select("Id"), "Id", "left_semi").distinct()
    per_id = distinct.groupBy("Id").agg(F.count(F.lit(1)).alias("Distinct_Rows"))
    return repeated.join(per_id, "Id").select("Id", "Rows", "Distinct_Rows")


def preview_order() -> list:
    """Feature ascending, total descending, value ascending; nulls last."""
    return [
        F.col("Feature_Name").asc(),
        F.col("Total").desc_nulls_last(),
        F.col("Feature_Value").asc_nulls_last(),
    ]


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 report rows by feature, total (largest first) and value."""
    top = preview(report(spark, data_dir), preview_order(), 100)
    return top.select("Position", *REPORT_COLUMNS)


def report_csv_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the flagship report as one CSV file and read it back.

    Without ``out_path`` the report goes to a new folder under the shared
    checkpoint folder.  An existing path is refused.
    """
    if out_path is None:
        out_path = os.path.join(checkpoint_dir(spark), f"report-{uuid.uuid4().hex}")
    write_report_csv(report(spark, data_dir), out_path, order=preview_order(), single_file=True)
    return read_report_csv(spark, out_path)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and empty-string counts of every column, in one pass."""
    df = _rows(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, dtype) in enumerate(df.dtypes):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"_null{i}"))
        empty = F.count_if(F.col(name) == "") if dtype == "string" else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"_empty{i}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(
        f"'{name}', _null{i}, _empty{i}" for i, name in enumerate(df.columns)
    )
    return wide.selectExpr(
        f"stack({len(df.columns)}, {stacked}) AS (Column_Name, Null_Rows, Empty_Rows)", "_rows AS Total_Rows"
    ).select(
        "Column_Name",
        F.col("Null_Rows").cast("bigint"),
        F.col("Empty_Rows").cast("bigint"),
        F.col("Total_Rows").cast("bigint"),
    )


def _stack_features(wide: DataFrame, features: list[str], cols: list[str], out: list[str]) -> DataFrame:
    """Turn one wide row of ``<col><i>`` figures into one row per feature."""
    parts = []
    for i, feature in enumerate(features):
        parts.append(f"'{feature}'")
        parts.extend(f"`{c}{i}`" for c in cols)
    return wide.selectExpr(f"stack({len(features)}, {', '.join(parts)}) AS ({', '.join([NAME, *out])})")


def approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each feature's distinct non-null values.

    One sketch aggregate grouped by feature over the unpivoted rows: every
    partition sends one fixed-size sketch per feature to the merge, whatever
    the number of values, and the aggregation buffer does not widen with the
    number of features.
    """
    df = _rows(spark, data_dir)
    features = typed_features(df)
    long = long_form(df, features, carry=[])
    estimates = long.groupBy(NAME).agg(F.approx_count_distinct(VALUE, rsd).alias("Approx_Distinct"))
    return estimates.select(NAME, F.col("Approx_Distinct").cast("double"))


def heavy_values(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of the rows of their feature.

    A one-pass frequent-items sketch proposes at most ``1/support`` candidates
    per feature (a superset of the heavy values); the candidates, a table of
    bounded size, are broadcast and counted exactly, so no feature is ever
    grouped in full.  Null counts as a value and is always a candidate.
    """
    df = _rows(spark, data_dir)
    features = typed_features(df)
    support = share * 0.9
    sketch = df.stat.freqItems(features, support)
    candidates = None
    for feature in features:
        part = sketch.select(
            F.lit(feature).alias("_name"), F.explode(f"{feature}_freqItems").alias("_value")
        ).union(sketch.select(F.lit(feature).alias("_name"), F.lit(None).cast("string").alias("_value")))
        candidates = part if candidates is None else candidates.union(part)
    # The sketch may list null too: keep each candidate once.
    candidates = candidates.distinct()
    long = long_form(df, features, carry=[])
    matched = long.join(
        F.broadcast(candidates),
        (F.col(NAME) == F.col("_name")) & F.col(VALUE).eqNullSafe(F.col("_value")),
    )
    counts = matched.groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias("_rows"))
    all_rows = df.agg(F.count(F.lit(1))).scalar()
    shares = counts.select(NAME, VALUE, (F.col("_rows") / all_rows).alias("Row_Share"))
    return shares.filter(F.col("Row_Share") >= share)


def total_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each feature's value totals."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    totals = feature_totals(df, rules, features)
    q = totals.groupBy(NAME).agg(
        F.percentile_approx("Total", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select(
        NAME,
        F.col("_q")[0].cast("double").alias("P50"),
        F.col("_q")[1].cast("double").alias("P90"),
        F.col("_q")[2].cast("double").alias("P99"),
    )


def sampled_report(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """The flagship report estimated from a Bernoulli sample of the rows.

    Sums and counts are scaled up by ``1/fraction``; distinct-id totals come
    from a HyperLogLog++ sketch per value, which needs no sample.  Shares are
    apportioned from the estimates as in the exact report.
    """
    df, features, rules = _rows_and_rules(spark, data_dir)
    sample = df.sample(fraction=fraction, seed=seed)
    scaled = [f for f in features if rules[f] in (SUM, COUNT)]
    sketched = [f for f in features if f not in scaled]
    parts = []
    if scaled:
        est = feature_totals(sample, rules, scaled).withColumn(
            "Total", F.round(F.col("Total") / F.lit(fraction)).cast("bigint")
        )
        parts.append(est)
    if sketched:
        long = long_form(df, sketched, carry=["Id"])
        est = long.groupBy(NAME, VALUE).agg(F.approx_count_distinct("Id").cast("bigint").alias("Total"))
        parts.append(est)
    totals = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return apportion(totals, bounded_groups=True)


def id_like_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report for the store and basket codes, which have far more
    values than there are units to share."""
    df, _, rules = _rows_and_rules(spark, data_dir)
    return feature_distribution(df, rules, ["Feature_G", "Feature_H"])


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per feature: rule, values, null rows, grand total, spare units."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    totals = feature_totals(df, rules, features)
    prepared, _ = ranking_keys(totals, bounded_groups=True)
    per = prepared.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("Value_Count"),
        F.max("Sum_total").alias("Sum_total"),
        F.sum("Base_Units").alias("_base_sum"),
    )
    s = F.col("Sum_total")
    per = per.withColumn("Deficit", F.when(s.isNotNull() & (s != 0), F.lit(1000) - F.col("_base_sum")))
    nulls = df.agg(*[F.count_if(F.col(f).isNull()).alias(f"_n{i}") for i, f in enumerate(features)])
    nulls = _stack_features(nulls, features, ["_n"], ["Null_Value_Rows"])
    rule_of = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(rules[f]))])
    joined = attach(per, nulls, [NAME], bounded=True)
    return joined.select(
        NAME,
        rule_of[F.col(NAME)].alias("Rule"),
        F.col("Value_Count").cast("bigint"),
        F.col("Null_Value_Rows").cast("bigint"),
        F.col("Sum_total").cast("decimal(38,0)"),
        F.col("Deficit").cast("bigint"),
    )


def report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the flagship report's promises per feature; fail the run if one breaks.

    Rows_Match: one report row per distinct input value (null as one).
    Units_Sum: thousandths summed.  Floor_Or_Ceil: each unit count is the floor
    or ceiling of its exact share.  Monotone: no larger total has fewer units,
    checked on at most 1001 rows per feature (one per unit count).
    """
    df, features, rules = _rows_and_rules(spark, data_dir)
    # Three checks read the report: save it once rather than apportion three times.
    return check_report(materialize(feature_distribution(df, rules, features)), df, features)


def check_report(out: DataFrame, df: DataFrame, features: list[str]) -> DataFrame:
    """The checks of report ``out`` over the input ``df``, one row per feature.

    They run before this returns, and a broken one raises ``ValueError`` with
    the features' names; a feature that the report lacks breaks them too.
    """
    return check_shares(out, long_form(df, features, carry=[]))


def check_shares(out: DataFrame, values: DataFrame) -> DataFrame:
    """The same checks for a report over ``values``, rows of ``Feature_Name, Feature_Value``."""
    sums = out.groupBy(NAME).agg(F.sum(exact(F.col("Total"))).alias("_s"))
    rows = attach(out, sums, [NAME], bounded=True)
    s = F.col("_s")
    ok = F.col("Total").isNotNull() & s.isNotNull() & (s != 0)
    scaled = exact(F.col("Total")) * F.lit(1000)
    rows = rows.withColumns(
        {
            "_units": F.round(F.col("Percentage") * 1000).cast("bigint"),
            "_base": F.when(ok, F.floor(F.try_divide(scaled, s))).cast("bigint"),
            "_rem": F.when(ok, scaled % s),
        }
    )
    good_unit = (
        F.col("_units").isNull() & ~ok
        | (F.col("_units") == F.col("_base"))
        | ((F.col("_units") == F.col("_base") + 1) & (F.col("_rem") > 0))
    )
    per = rows.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("_report_rows"),
        F.count_distinct(VALUE).alias("_report_values"),
        F.max(F.col(VALUE).isNull().cast("int")).alias("_report_null"),
        F.sum("_units").alias("Units_Sum"),
        F.bool_and(F.coalesce(good_unit, F.lit(False))).alias("Floor_Or_Ceil"),
        F.max("_s").alias("_s"),
    )
    distinct_in = values.select(NAME, VALUE).distinct()
    distinct_in = distinct_in.groupBy(NAME).agg(F.count(F.lit(1)).alias("_input_values"))
    by_units = rows.filter(F.col("_units").isNotNull()).groupBy(NAME, "_units").agg(
        F.min("Total").alias("_min_t"), F.max("Total").alias("_max_t")
    )
    lower = Window.partitionBy(NAME).orderBy("_units").rowsBetween(Window.unboundedPreceding, -1)
    by_units = by_units.withColumn("_max_below", F.max("_max_t").over(lower))
    mono = by_units.groupBy(NAME).agg(
        F.bool_and(F.coalesce(F.col("_min_t") >= F.col("_max_below"), F.lit(True))).alias("Monotone")
    )
    checks = attach(distinct_in, per, [NAME], bounded=True, how="left")
    checks = attach(checks, mono, [NAME], bounded=True, how="left")
    rows_match = (F.col("_report_rows") == F.col("_report_values") + F.col("_report_null")) & (
        F.col("_report_rows") == F.col("_input_values")
    )
    monotone = F.coalesce(F.col("Monotone"), F.lit(True))
    s = F.col("_s")
    units_ok = F.when(s.isNotNull() & (s != 0), F.col("Units_Sum") == 1000).otherwise(
        F.col("Units_Sum").isNull() | (F.col("Units_Sum") == 0)
    )
    all_ok = rows_match & F.col("Floor_Or_Ceil") & monotone & units_ok
    checked = checks.select(
        NAME,
        F.coalesce(rows_match, F.lit(False)).alias("Rows_Match"),
        F.col("Units_Sum").cast("bigint"),
        F.coalesce("Floor_Or_Ceil", F.lit(False)).alias("Floor_Or_Ceil"),
        monotone.alias("Monotone"),
        F.coalesce(all_ok, F.lit(False)).alias("_ok"),
    )
    rows = checked.collect()  # one per feature column
    broken = sorted(row[NAME] for row in rows if not row["_ok"])
    if broken:
        raise ValueError(f"report checks failed for {', '.join(broken)}")
    return out.sparkSession.createDataFrame([tuple(row)[:-1] for row in rows], checked.drop("_ok").schema)


def conditional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each Feature_A value, the distribution of Feature_B by id count."""
    df = _rows(spark, data_dir)
    pairs = df.groupBy("Feature_A", "Feature_B").agg(F.count("Id").alias("Total"))
    return apportion(pairs, ["Feature_A"], ["Feature_B"])


def _pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).groupBy("Feature_A", "Feature_C").agg(F.sum("N").cast("bigint").alias("Total"))


def pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint distribution of (Feature_A, Feature_C) by summed measure."""
    return apportion(_pair_totals(spark, data_dir), [], ["Feature_A", "Feature_C"])


def balanced_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs, rounded so that the table can be published with its row and column sums."""
    return balanced_shares(_pair_totals(spark, data_dir), "Feature_A", "Feature_C")


def top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest values of every feature in the flagship report."""
    ranking = Window.partitionBy(NAME).orderBy(
        F.col("Total").desc_nulls_last(), F.col(VALUE).asc_nulls_last()
    )
    ranked = report(spark, data_dir).withColumn("Rank", F.row_number().over(ranking))
    return ranked.filter(F.col("Rank") <= n).select(NAME, F.col("Rank").cast("int"), VALUE, "Total", "Percentage")


def normalized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report after folding case, surrounding blanks and Unicode form."""
    df, features, rules = _rows_and_rules(spark, data_dir)
    totals = feature_totals(df, rules, features, fold=normalized)
    return apportion(totals, [NAME], [VALUE], bounded_groups=True)


def stacked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed-rows report and the pre-summed report in one long table."""
    ours = report(spark, data_dir).withColumn("Source", F.lit(FEATURE_TABLE))
    pre = read_table(spark, data_dir, SHARE_TOTALS).select(NAME, VALUE, "Total")
    theirs = apportion(pre).withColumn("Source", F.lit(SHARE_TOTALS))
    cols = ["Source", *REPORT_COLUMNS]
    return ours.select(*cols).unionByName(theirs.select(*cols))


# DuckDB statements over views `feature_table`, `total_rules` and
# `share_totals`, stating what each report returns.
FEATURE_REPORT_SQL = (
    "WITH " + apportioned(RULE_TOTALS, ["Feature_Name"], ["Feature_Value"])
    + " SELECT Feature_Name, Feature_Value, Total, pct AS Percentage FROM apportioned"
)

RULE_TOTALS_SQL = RULE_TOTALS

SHIPPED_TOTALS_SQL = """
SELECT 'Feature_A' AS Feature_Name, Feature_A AS Feature_Value, CAST(SUM(N) AS BIGINT) AS Total
FROM feature_table GROUP BY Feature_A
UNION ALL SELECT 'Feature_B', Feature_B, COUNT(Id) FROM feature_table GROUP BY Feature_B
UNION ALL SELECT 'Feature_C', Feature_C, CAST(SUM(N) AS BIGINT) FROM feature_table GROUP BY Feature_C
"""

SUM_TOTALS_SQL = f"""
SELECT Feature_Name, Feature_Value, CAST(SUM(N) AS BIGINT) AS Total
FROM ({FEATURE_LONG}) GROUP BY Feature_Name, Feature_Value
"""

COUNT_TOTALS_SQL = f"""
SELECT Feature_Name, Feature_Value, COUNT(Id) AS Total
FROM ({FEATURE_LONG}) GROUP BY Feature_Name, Feature_Value
"""

VIEW_ROWS_SQL = "SELECT * FROM feature_table"

FEATURE_A_SHARE_SQL = """
SELECT Feature_A AS Feature_Value, CAST(SUM(N) AS BIGINT) AS Total,
       CAST(SUM(N) AS DOUBLE) / NULLIF(CAST((SELECT SUM(N) FROM feature_table) AS DOUBLE), 0) AS Fraction
FROM feature_table GROUP BY Feature_A
"""

DUPLICATE_IDS_SQL = """
SELECT Id, SUM(copies) AS Rows, COUNT(*) AS Distinct_Rows FROM (
  SELECT Id, Feature_A, Feature_B, Feature_C, Feature_D, Feature_E, Feature_F, Feature_G, Feature_H, N,
         COUNT(*) AS copies
  FROM feature_table WHERE Id IS NOT NULL
  GROUP BY ALL
) GROUP BY Id HAVING SUM(copies) > 1
"""

REPORT_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Feature_Name, Total DESC NULLS LAST, Feature_Value ASC NULLS LAST) AS INTEGER)
         AS Position, Feature_Name, Feature_Value, Total, Percentage
FROM ({FEATURE_REPORT_SQL})
ORDER BY Position LIMIT 100
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS Column_Name, COUNT(*) FILTER (WHERE {c} IS NULL) AS Null_Rows, "
    + (f"COUNT(*) FILTER (WHERE {c} = '')" if c != "N" else "CAST(0 AS BIGINT)")
    + " AS Empty_Rows, COUNT(*) AS Total_Rows FROM feature_table"
    for c in ["Id", *[f"Feature_{x}" for x in "ABCDEFGH"], "N"]
)

ID_LIKE_REPORT_SQL = (
    f"SELECT * FROM ({FEATURE_REPORT_SQL}) WHERE Feature_Name IN ('Feature_G', 'Feature_H')"
)

FEATURE_SUMMARY_SQL = f"""
WITH {apportioned(RULE_TOTALS, ["Feature_Name"], ["Feature_Value"])},
per AS (
  SELECT Feature_Name, COUNT(*) AS Value_Count, CAST(MAX(s) AS DECIMAL(38,0)) AS Sum_total,
         CAST(MAX(k) AS BIGINT) AS Deficit
  FROM apportioned GROUP BY Feature_Name
),
nulls AS (
  SELECT Feature_Name, COUNT(*) FILTER (WHERE Feature_Value IS NULL) AS Null_Value_Rows
  FROM ({FEATURE_LONG}) GROUP BY Feature_Name
)
SELECT p.Feature_Name, r.Rule, p.Value_Count, n.Null_Value_Rows, p.Sum_total, p.Deficit
FROM per p JOIN nulls n USING (Feature_Name) JOIN total_rules r USING (Feature_Name)
"""

REPORT_CHECKS_SQL = f"""
SELECT Feature_Name, TRUE AS Rows_Match, CAST(SUM(ROUND(Percentage * 1000)) AS BIGINT) AS Units_Sum,
       TRUE AS Floor_Or_Ceil, TRUE AS Monotone
FROM ({FEATURE_REPORT_SQL}) GROUP BY Feature_Name
"""

CONDITIONAL_REPORT_SQL = (
    "WITH "
    + apportioned(
        "SELECT Feature_A, Feature_B, COUNT(Id) AS Total FROM feature_table GROUP BY Feature_A, Feature_B",
        ["Feature_A"],
        ["Feature_B"],
    )
    + " SELECT Feature_A, Feature_B, Total, pct AS Percentage FROM apportioned"
)

PAIR_REPORT_SQL = (
    "WITH "
    + apportioned(
        "SELECT Feature_A, Feature_C, CAST(SUM(N) AS BIGINT) AS Total FROM feature_table GROUP BY Feature_A, Feature_C",
        [],
        ["Feature_A", "Feature_C"],
    )
    + " SELECT Feature_A, Feature_C, Total, pct AS Percentage FROM apportioned"
)

TOP_VALUES_SQL = f"""
SELECT Feature_Name, CAST(r AS INTEGER) AS Rank, Feature_Value, Total, Percentage FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Feature_Name
                               ORDER BY Total DESC NULLS LAST, Feature_Value ASC NULLS LAST) AS r
  FROM ({FEATURE_REPORT_SQL})
) WHERE r <= 10
"""

STACKED_REPORTS_SQL = f"""
SELECT 'feature_table' AS Source, * FROM ({FEATURE_REPORT_SQL})
UNION ALL
SELECT 'share_totals' AS Source, * FROM (
  WITH {apportioned("SELECT Feature_Name, Feature_Value, Total FROM share_totals", ["Feature_Name"], ["Feature_Value"])}
  SELECT Feature_Name, Feature_Value, Total, pct AS Percentage FROM apportioned
)
"""
