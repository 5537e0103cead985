"""Reports over delivered CSV files, given as a table of their lines.

``input_lines(source_file, line_no, landed_at, line)`` holds every delivered
line; a redelivered file repeats all its lines with a later ``landed_at`` and
replaces the earlier delivery.  Only each file's latest delivery is read, at the
width of its line 1; files wider than 26 features are refused.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.jobs.tables import INPUT_LINES, delivered_rules, read_table
from sharewise.operators.apportion import apportion, ranking_keys
from sharewise.operators.checkpoints import checkpoint_dir
from sharewise.operators.joins import attach
from sharewise.operators.rules import sql_rules
from sharewise.operators.totals import NAME, VALUE, long_totals
from sharewise.plans.sql import file_report_sql
from sharewise.sources.deliveries import (
    FILE,
    delivery_files,
    latest_lines,
    line_problems,
    long_features,
    parse_lines,
)

PARSED_VIEW = "parsed_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INPUT_LINES)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(latest_lines(_lines(spark, data_dir)))


def latest_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's latest delivery, one row per line, with delivery figures."""
    latest = latest_lines(_lines(spark, data_dir))
    return latest.select(FILE, "line_no", "line", "Landed_At", "First_Landed_At", "Deliveries")


def file_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: fields and features of line 1, whether it can be read, deliveries."""
    files = delivery_files(_lines(spark, data_dir))
    return files.select(FILE, "N_Fields", "N_Features", "Accepted", "Deliveries")


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of the readable files, parsed at its file's width."""
    return _parsed(spark, data_dir).select(FILE, "line_no", "Id", "Features", "N")


def problem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the permissive reader would fill, cut or skip, with the reason.

    They are written aside below the checkpoint folder, to be looked at or sent
    back, and read from there.
    """
    found = line_problems(latest_lines(_lines(spark, data_dir)))
    aside = f"{checkpoint_dir(spark)}/problem-lines-{uuid4().hex}"
    found.write.parquet(aside)
    return spark.read.schema(found.schema).parquet(aside)


def file_reports(lines: DataFrame, rules: dict[str, str], keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per file of a table of delivered lines: every feature value's total
    under its rule and rounded share (``source_file, keep..., Feature_Name,
    Feature_Value, Total, Percentage``).  ``keep`` may name ``Landed_At``."""
    by = [FILE, *keep]
    long = long_features(parse_lines(latest_lines(lines)), keep=by)
    totals = long_totals(long, rules, by=by)
    return apportion(totals, [FILE, NAME], [VALUE])


def combined_report(lines: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One report over the latest delivery of every accepted file in ``lines``."""
    long = long_features(parse_lines(latest_lines(lines)))
    totals = long_totals(long, rules)
    return apportion(totals, [NAME], [VALUE], bounded_groups=True)


def per_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: each feature value's total under its rule and rounded share."""
    return file_reports(_lines(spark, data_dir), delivered_rules(spark, data_dir))


def per_file_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file report as SQL over a registered view of the parsed lines."""
    rules = delivered_rules(spark, data_dir)
    _parsed(spark, data_dir).createOrReplaceTempView(PARSED_VIEW)
    return file_report_sql(spark, PARSED_VIEW, sql_rules(rules))


def all_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report over every accepted file, features stacked by name."""
    return combined_report(_lines(spark, data_dir), delivered_rules(spark, data_dir))


def distinct_file_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report rows across the per-file reports."""
    return per_file_report(spark, data_dir).drop(FILE).distinct()


def per_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and feature: rule, values, parsed rows, grand total, spare units."""
    rules = delivered_rules(spark, data_dir)
    parsed = _parsed(spark, data_dir)
    totals = long_totals(long_features(parsed), rules, by=[FILE])
    prepared, _ = ranking_keys(totals, [FILE, NAME])
    per = prepared.groupBy(FILE, NAME).agg(
        F.count(F.lit(1)).alias("Value_Count"),
        F.max("Sum_total").alias("Sum_total"),
        F.sum("Base_Units").alias("_base_sum"),
    )
    rows = parsed.groupBy(FILE).agg(F.count(F.lit(1)).alias("Parsed_Rows"))
    joined = attach(per, rows, [FILE], bounded=False)
    rule_of = F.create_map(*[x for name, rule in rules.items() for x in (F.lit(name), F.lit(rule))])
    s = F.col("Sum_total")
    return joined.select(
        FILE,
        NAME,
        rule_of[F.col(NAME)].alias("Rule"),
        F.col("Value_Count").cast("bigint"),
        F.col("Parsed_Rows").cast("bigint"),
        s.cast("decimal(38,0)").alias("Sum_total"),
        F.when(s.isNotNull() & (s != 0), F.lit(1000) - F.col("_base_sum")).cast("bigint").alias("Deficit"),
    )


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _feature_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature_A value and measure of every parsed line, with the file's first landing."""
    parsed = _parsed(spark, data_dir)
    return parsed.select(
        FILE,
        F.col("Features")[0].alias(VALUE),
        "N",
        F.col("First_Landed_At"),
    )


def daily_feature_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of first landing, the distribution of Feature_A (sum of N)."""
    rows = _feature_a(spark, data_dir).withColumn("Landing_Date", utc_day(F.col("First_Landed_At")))
    totals = rows.groupBy("Landing_Date", VALUE).agg(F.sum("N").cast("bigint").alias("Total"))
    return apportion(totals, ["Landing_Date"], [VALUE])


def cumulative_daily_feature_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landing day, Feature_A over everything first landed up to that day.

    Daily totals per value are carried forward day by day with a running sum
    over the value's days; every landing day on or after a value's first day
    gets a row (the calendar of landing days is small and broadcast).
    """
    rows = _feature_a(spark, data_dir).withColumn("Landing_Date", utc_day(F.col("First_Landed_At")))
    daily = rows.groupBy("Landing_Date", VALUE).agg(F.sum("N").cast("bigint").alias("_day_total"))
    days = rows.select(F.col("Landing_Date").alias("As_Of")).distinct()
    firsts = daily.groupBy(VALUE).agg(F.min("Landing_Date").alias("_first_day"))
    grid = firsts.join(F.broadcast(days), F.col("As_Of") >= F.col("_first_day")).select(VALUE, "As_Of")
    cond = F.col(VALUE).eqNullSafe(F.col("_v")) & (F.col("As_Of") == F.col("Landing_Date"))
    filled = grid.join(daily.withColumnRenamed(VALUE, "_v"), cond, "left").select(VALUE, "As_Of", "_day_total")
    running = Window.partitionBy(VALUE).orderBy("As_Of").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.withColumn("Total", F.sum("_day_total").over(running)).select("As_Of", VALUE, "Total")
    return apportion(totals, ["As_Of"], [VALUE])


def weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each Feature_A value's rounded share."""
    rows = _feature_a(spark, data_dir).withColumn(
        "Week", F.date_trunc("week", utc_day(F.col("First_Landed_At")).cast("timestamp")).cast("date")
    )
    totals = rows.groupBy("Week", VALUE).agg(F.sum("N").cast("bigint").alias("Total"))
    shares = apportion(totals, ["Week"], [VALUE])
    previous = shares.select(
        F.date_add(F.col("Week"), 7).alias("_week"),
        F.col(VALUE).alias("_value"),
        F.col("Percentage").alias("Previous_Percentage"),
    )
    cond = (F.col("Week") == F.col("_week")) & F.col(VALUE).eqNullSafe(F.col("_value"))
    joined = shares.join(previous, cond, "left")
    return joined.select(
        "Week",
        VALUE,
        "Total",
        "Percentage",
        "Previous_Percentage",
        (F.col("Percentage") - F.col("Previous_Percentage")).alias("Change"),
    )



def refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file that cannot be read for its width, to send back.

    Per refused file: the fields and features of line 1 of its latest
    delivery, how many lines that delivery has, how many deliveries there were
    and when the first and the latest landed.  A latest delivery without a
    line 1 has no width and is refused too.
    """
    lines = _lines(spark, data_dir)
    files = delivery_files(lines).filter(~F.coalesce(F.col("Accepted"), F.lit(False)))
    latest = latest_lines(lines, files)
    # Two steps so a large refused file is counted by many tasks.
    per_line = latest.groupBy(FILE, "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_line.groupBy(FILE).agg(F.count(F.lit(1)).cast("bigint").alias("Lines"))
    joined = attach(files, counts, [FILE], bounded=False, how="left")
    return joined.select(
        FILE,
        "N_Fields",
        "N_Features",
        F.coalesce(F.col("Lines"), F.lit(0).cast("bigint")).alias("Lines"),
        "Deliveries",
        "First_Landed_At",
        "Landed_At",
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per redelivered file, how its latest delivery differs from the one before.

    Lines are matched by line number.  A line is changed when both deliveries
    have it with different text, added when only the latest has it and removed
    when only the earlier one has it.  ``Late_Copy`` marks a redelivery equal
    to the delivery before it, line for line; otherwise it is a correction and
    the first and last differing line numbers say where to look.

    Only the two most recent deliveries of a file are compared.
    """
    lines = _lines(spark, data_dir)
    deliveries = lines.groupBy(FILE, "landed_at").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per delivery, so a file's deliveries are few whatever its size.
    newest = Window.partitionBy(FILE).orderBy(F.col("landed_at").desc())
    ranked = deliveries.select(
        FILE,
        "landed_at",
        F.row_number().over(newest).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(FILE)).alias("_deliveries"),
    ).filter((F.col("_deliveries") >= 2) & (F.col("_rank") <= 2))
    pairs = ranked.groupBy(FILE).agg(
        F.max("_deliveries").cast("int").alias("Deliveries"),
        F.max(F.when(F.col("_rank") == 2, F.col("landed_at"))).alias("Previous_Landed_At"),
        F.max(F.when(F.col("_rank") == 1, F.col("landed_at"))).alias("Landed_At"),
    )
    compared = attach(lines, ranked.select(FILE, "landed_at", "_rank"), [FILE, "landed_at"], bounded=False)
    # Both deliveries of a line number meet in one group; a file's lines
    # spread over many tasks by line number.
    per_line = compared.groupBy(FILE, "line_no").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("line"))).alias("_now"),
        F.max(F.when(F.col("_rank") == 2, F.col("line"))).alias("_before"),
    )
    now = F.col("_now")
    before = F.col("_before")
    differs = ~now.eqNullSafe(before)
    line_no = F.col("line_no")
    per_file = per_line.groupBy(FILE).agg(
        F.count(before).alias("Previous_Lines"),
        F.count(now).alias("Lines"),
        F.count(F.when(now.isNotNull() & before.isNotNull() & (now != before), F.lit(1))).alias("Changed_Lines"),
        F.count(F.when(before.isNull(), F.lit(1))).alias("Added_Lines"),
        F.count(F.when(now.isNull(), F.lit(1))).alias("Removed_Lines"),
        F.min(F.when(differs, line_no)).alias("First_Changed_Line"),
        F.max(F.when(differs, line_no)).alias("Last_Changed_Line"),
    )
    joined = attach(pairs, per_file, [FILE], bounded=False)
    return joined.select(
        FILE,
        "Deliveries",
        "Previous_Landed_At",
        "Landed_At",
        "Previous_Lines",
        "Lines",
        "Changed_Lines",
        "Added_Lines",
        "Removed_Lines",
        "First_Changed_Line",
        "Last_Changed_Line",
        F.col("First_Changed_Line").isNull().alias("Late_Copy"),
    )


def utc_month(ts: F.Column) -> F.Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-files report per UTC calendar month of the files' first landing.

    Every feature of every accepted file counts towards the month its file
    first landed in (its latest delivery's lines are read); each month and
    feature gets its own shares in thousandths summing to 1.  Distinct-id
    features count an id once per month across files.
    """
    rules = delivered_rules(spark, data_dir)
    parsed = _parsed(spark, data_dir).withColumn("Landing_Month", utc_month(F.col("First_Landed_At")))
    long = long_features(parsed, keep=["Landing_Month"])
    totals = long_totals(long, rules, by=["Landing_Month"])
    return apportion(totals, ["Landing_Month", NAME], [VALUE])



def file_mix_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file and feature, how far the file's mix is from all files'.

    ``Distance`` is the total variation distance between the file's exact
    value shares and the all-files shares of the same feature: half the sum
    of absolute share differences over every value of the feature, 0 when the
    file has the same mix as all files together and 1 when they share no
    value.  Values the file lacks count with their whole all-files share.
    Null totals count as no share; the distance is null when the file's or
    all files' feature total is 0.

    Only the file's own values are joined with the all-files shares (on
    feature and value), so no file is paired with values it does not have.
    """
    rules = delivered_rules(spark, data_dir)
    long = long_features(_parsed(spark, data_dir), keep=[FILE])
    per_file = long_totals(long, rules, by=[FILE])
    combined = long_totals(long, rules)

    def shares(totals: DataFrame, group: list[str], bounded: bool) -> DataFrame:
        sums = totals.groupBy(*group).agg(F.sum(F.col("Total").cast("decimal(38,0)")).alias("_s"))
        rows = attach(totals, sums, group, bounded=bounded)
        s = F.col("_s")
        share = F.when(s.isNotNull() & (s != 0), F.coalesce(F.col("Total"), F.lit(0)).cast("double") / s.cast("double"))
        return rows.withColumn("_share", share).withColumn("_usable", s.isNotNull() & (s != 0))

    files = shares(per_file, [FILE, NAME], bounded=False)
    overall = shares(combined, [NAME], bounded=True).select(
        F.col(NAME).alias("_name"), F.col(VALUE).alias("_value"),
        F.col("_share").alias("_all_share"), F.col("_usable").alias("_all_usable"),
    )
    joined = files.join(
        overall, F.col(NAME).eqNullSafe(F.col("_name")) & F.col(VALUE).eqNullSafe(F.col("_value")), "left"
    )
    per = joined.groupBy(FILE, NAME).agg(
        F.count(F.lit(1)).cast("bigint").alias("Values"),
        F.sum(F.abs(F.col("_share") - F.col("_all_share"))).alias("_diff"),
        F.sum("_all_share").alias("_covered"),
        F.bool_and(F.col("_usable") & F.coalesce(F.col("_all_usable"), F.lit(False))).alias("_ok"),
    )
    distance = F.when(
        F.col("_ok"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("_diff") + 1 - F.col("_covered")) / 2))
    )
    return per.select(FILE, NAME, "Values", distance.alias("Distance"))


# DuckDB statements over a view `input_lines`, stating what the file-level
# reports return.
_FILES_SQL = """
files AS (
  SELECT source_file, MAX(landed_at) AS last_at, MIN(landed_at) AS first_at,
         COUNT(DISTINCT landed_at) AS deliveries
  FROM input_lines GROUP BY source_file
)"""

LATEST_DELIVERY_LINES_SQL = f"""WITH {_FILES_SQL}
SELECT l.source_file, l.line_no, l.line, l.landed_at AS Landed_At, f.first_at AS First_Landed_At,
       CAST(f.deliveries AS INTEGER) AS Deliveries
FROM input_lines l JOIN files f ON l.source_file = f.source_file AND l.landed_at = f.last_at
"""

FILE_WIDTHS_SQL = f"""WITH {_FILES_SQL},
first_lines AS (
  SELECT f.source_file, f.deliveries, regexp_replace(l.line, '"[^"]*"', '', 'g') AS unquoted
  FROM input_lines l JOIN files f ON l.source_file = f.source_file AND l.landed_at = f.last_at
  WHERE l.line_no = 1
),
counted AS (
  SELECT source_file, deliveries, length(unquoted) - length(replace(unquoted, ',', '')) + 1 AS n
  FROM first_lines
)
SELECT source_file, CAST(n AS INTEGER) AS N_Fields, CAST(n - 2 AS INTEGER) AS N_Features,
       (n - 2 BETWEEN 1 AND 26) AS Accepted, CAST(deliveries AS INTEGER) AS Deliveries
FROM counted
"""


REFUSED_FILES_SQL = f"""WITH {_FILES_SQL},
first_lines AS (
  SELECT l.source_file, regexp_replace(l.line, '"[^"]*"', '', 'g') AS unquoted
  FROM input_lines l JOIN files f ON l.source_file = f.source_file AND l.landed_at = f.last_at
  WHERE l.line_no = 1
),
latest_counts AS (
  SELECT l.source_file, COUNT(DISTINCT l.line_no) AS lines
  FROM input_lines l JOIN files f ON l.source_file = f.source_file AND l.landed_at = f.last_at
  GROUP BY l.source_file
),
widths AS (
  SELECT f.source_file, f.deliveries, f.first_at, f.last_at,
         length(fl.unquoted) - length(replace(fl.unquoted, ',', '')) + 1 AS n
  FROM files f LEFT JOIN first_lines fl ON f.source_file = fl.source_file
)
SELECT w.source_file, CAST(w.n AS INTEGER) AS N_Fields, CAST(w.n - 2 AS INTEGER) AS N_Features,
       CAST(c.lines AS BIGINT) AS Lines, CAST(w.deliveries AS INTEGER) AS Deliveries,
       w.first_at AS First_Landed_At, w.last_at AS Landed_At
FROM widths w JOIN latest_counts c ON w.source_file = c.source_file
WHERE NOT coalesce(w.n - 2 BETWEEN 1 AND 26, false)
"""

REDELIVERY_CHANGES_SQL = """WITH deliveries AS (
  SELECT source_file, landed_at,
         row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) AS rnk,
         COUNT(*) OVER (PARTITION BY source_file) AS n
  FROM (SELECT DISTINCT source_file, landed_at FROM input_lines)
),
pairs AS (
  SELECT source_file, n AS deliveries,
         MAX(CASE WHEN rnk = 2 THEN landed_at END) AS prev_at,
         MAX(CASE WHEN rnk = 1 THEN landed_at END) AS last_at
  FROM deliveries WHERE n >= 2 GROUP BY source_file, n
),
per_line AS (
  SELECT l.source_file, l.line_no,
         MAX(CASE WHEN l.landed_at = p.last_at THEN l.line END) AS now_line,
         MAX(CASE WHEN l.landed_at = p.prev_at THEN l.line END) AS before_line
  FROM input_lines l JOIN pairs p ON l.source_file = p.source_file
  WHERE l.landed_at IN (p.last_at, p.prev_at)
  GROUP BY l.source_file, l.line_no
)
SELECT p.source_file, CAST(p.deliveries AS INTEGER) AS Deliveries,
       p.prev_at AS Previous_Landed_At, p.last_at AS Landed_At,
       COUNT(before_line) AS Previous_Lines, COUNT(now_line) AS Lines,
       COUNT(*) FILTER (WHERE now_line <> before_line) AS Changed_Lines,
       COUNT(*) FILTER (WHERE before_line IS NULL) AS Added_Lines,
       COUNT(*) FILTER (WHERE now_line IS NULL) AS Removed_Lines,
       MIN(line_no) FILTER (WHERE now_line IS DISTINCT FROM before_line) AS First_Changed_Line,
       MAX(line_no) FILTER (WHERE now_line IS DISTINCT FROM before_line) AS Last_Changed_Line,
       COUNT(*) FILTER (WHERE now_line IS DISTINCT FROM before_line) = 0 AS Late_Copy
FROM pairs p JOIN per_line l ON p.source_file = l.source_file
GROUP BY p.source_file, p.deliveries, p.prev_at, p.last_at
"""
