"""Reports on who delivered what, from delivered lines and the senders' notes.

``delivery_notes(source_file, sent_at, sender, lines)`` announces files.  Only a
file's latest note counts, as only its latest delivery does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.jobs.tables import DELIVERY_NOTES, INPUT_LINES, delivered_rules, read_table
from sharewise.operators.apportion import apportion
from sharewise.operators.joins import attach
from sharewise.operators.totals import NAME, VALUE, long_totals
from sharewise.sources.deliveries import (
    FILE,
    delivery_files,
    latest_lines,
    long_features,
    parse_lines,
    problems_by_line,
)

SENDER = "sender"


def announcements(notes: DataFrame) -> DataFrame:
    """``source_file, sender, Announced_Lines`` of each file's latest note."""
    latest = notes.groupBy(FILE).agg(F.max(F.struct("sent_at", SENDER, "lines")).alias("_note"))
    return latest.select(FILE, f"_note.{SENDER}", F.col("_note.lines").cast("bigint").alias("Announced_Lines"))


def sender_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, each feature value's total and rounded share over all its files.

    Files without a note belong to the null sender.  Distinct ids count once per
    sender, in whichever of its files they are.
    """
    parsed = parse_lines(latest_lines(read_table(spark, data_dir, INPUT_LINES)))
    senders = announcements(read_table(spark, data_dir, DELIVERY_NOTES)).select(FILE, SENDER)
    sent = attach(parsed, senders, [FILE], bounded=False, how="left")
    totals = long_totals(long_features(sent, keep=[SENDER]), delivered_rules(spark, data_dir), by=[SENDER])
    return apportion(totals, [SENDER, NAME], [VALUE])


#: The same check in DuckDB SQL.
ANNOUNCED_FILES_SQL = """
WITH note AS (
  SELECT source_file, sender, lines FROM delivery_notes
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY sent_at DESC) = 1
), landed AS (
  SELECT source_file, count(*) AS n FROM input_lines GROUP BY source_file, landed_at
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) = 1
)
SELECT coalesce(note.source_file, landed.source_file) AS source_file, sender,
  CAST(lines AS BIGINT) AS Announced_Lines, n AS Landed_Lines,
  CASE WHEN note.source_file IS NULL THEN 'unannounced' WHEN n IS NULL THEN 'missing'
    WHEN lines IS NULL THEN 'uncounted' WHEN n < lines THEN 'short' WHEN n > lines THEN 'long'
    ELSE 'complete' END AS Status
FROM note FULL JOIN landed ON note.source_file = landed.source_file
"""


def announced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file announced or landed, and whether all its announced lines came.

    ``Status`` tells files to chase (``missing``, ``short``) from those that no
    note announced, whose note gives no number of lines, or that are too long.
    """
    notes = announcements(read_table(spark, data_dir, DELIVERY_NOTES)).withColumn("_announced", F.lit(True))
    deliveries = read_table(spark, data_dir, INPUT_LINES).groupBy(FILE, "landed_at").agg(F.count(F.lit(1)).alias("_lines"))
    landed = deliveries.groupBy(FILE).agg(F.max(F.struct("landed_at", "_lines"))["_lines"].alias("Landed_Lines"))
    announced, came = F.col("Announced_Lines"), F.col("Landed_Lines")
    status = (
        F.when(F.col("_announced").isNull(), "unannounced")
        .when(came.isNull(), "missing")
        .when(announced.isNull(), "uncounted")
        .when(came < announced, "short")
        .when(came > announced, "long")
        .otherwise("complete")
    )
    return notes.join(landed, FILE, "full").select(FILE, SENDER, "Announced_Lines", "Landed_Lines", status.alias("Status"))


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: files, redelivered and refused ones, lines, and lines with problems.

    Lines are those of the latest deliveries of files that were not refused; a
    line counts once however many problems it has.
    """
    lines = read_table(spark, data_dir, INPUT_LINES)
    files = delivery_files(lines)
    per_file = problems_by_line(latest_lines(lines, files)).groupBy(FILE).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.size("Problems") > 0).alias("_problem_lines")
    )
    senders = announcements(read_table(spark, data_dir, DELIVERY_NOTES)).select(FILE, SENDER)
    known = attach(files, per_file, [FILE], bounded=False, how="left")
    known = attach(known, senders, [FILE], bounded=False, how="left")
    per_sender = known.groupBy(SENDER).agg(
        F.count(F.lit(1)).alias("Files"),
        F.count_if(F.col("Deliveries") > 1).alias("Redelivered_Files"),
        F.count_if(~F.coalesce("Accepted", F.lit(False))).alias("Refused_Files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("Lines"),
        F.coalesce(F.sum("_problem_lines"), F.lit(0)).alias("Problem_Lines"),
    )
    return per_sender.withColumn("Problem_Share", F.try_divide("Problem_Lines", "Lines"))


def deliveries_with_notes(lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Every delivery with the note in force when it landed: the file's latest one until then.

    Notes and deliveries of a file are put in order of time together (a note
    before a delivery of the same instant), and each delivery takes the last note
    seen, so no delivery is compared with every note.
    """
    landed = lines.groupBy(FILE, F.col("landed_at").alias("at")).agg(F.count(F.lit(1)).alias("Landed_Lines"))
    note = F.struct(F.col("sent_at").alias("Sent_At"), SENDER, F.col("lines").cast("bigint").alias("Announced_Lines"))
    sent = notes.groupBy(FILE, F.col("sent_at").alias("at")).agg(F.max(note).alias("note"))
    events = landed.withColumn("note", F.lit(None).cast(sent.schema["note"].dataType)).unionByName(sent, allowMissingColumns=True)
    until_now = Window.partitionBy(FILE).orderBy("at", F.col("note").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.withColumn("_in_force", F.last("note", ignorenulls=True).over(until_now)).where("note is null")
    before = F.lag("_in_force").over(Window.partitionBy(FILE).orderBy("at"))
    sent_at = F.col("_in_force.Sent_At")
    return rows.withColumn("_before", before).select(
        FILE,
        F.col("at").alias("Landed_At"),
        f"_in_force.{SENDER}",
        sent_at.alias("Sent_At"),
        "_in_force.Announced_Lines",
        "Landed_Lines",
        ((F.unix_micros("at") - F.unix_micros(sent_at)) / 1_000_000).alias("Delay_Seconds"),
        F.when(sent_at.isNotNull(), F.coalesce(F.col("_before.Sent_At") == sent_at, F.lit(False))).alias("Reused_Note"),
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who sent each delivery, how long it took and whether it is complete."""
    return deliveries_with_notes(read_table(spark, data_dir, INPUT_LINES), read_table(spark, data_dir, DELIVERY_NOTES))
