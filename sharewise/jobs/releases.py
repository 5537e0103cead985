"""Releasing one checked report over delivered files.

A release leaves out files that are cut off or unreadable, says why, and appears
only if the report keeps all of its promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.functions.fields import MAX_FEATURES, field_count
from sharewise.jobs.senders import deliveries_with_notes
from sharewise.jobs.tables import DELIVERY_NOTES, INPUT_LINES, delivered_rules, read_table
from sharewise.jobs.typed_rows import check_shares
from sharewise.operators.apportion import apportion
from sharewise.operators.checkpoints import materialize
from sharewise.operators.joins import attach
from sharewise.operators.totals import NAME, VALUE, long_totals
from sharewise.sources.csv import read_report_csv, write_report_csv
from sharewise.sources.deliveries import FILE, latest_lines, line_problems, long_features, parse_lines
from sharewise.streaming.sources import job_folder


def judged_deliveries(lines: DataFrame, notes: DataFrame) -> DataFrame:
    """``source_file, Landed_At, N_Features, Reason``: every delivery, and what is wrong with it.

    ``Reason`` is null for a sound delivery: line 1 gives 1 to 26 features, and as
    many lines landed as the note in force says, if it says a number.
    """
    first_lines = lines.where("line_no = 1").select(FILE, F.col("landed_at").alias("Landed_At"), F.col("line").alias("_line1"))
    deliveries = attach(deliveries_with_notes(lines, notes), first_lines, [FILE, "Landed_At"], bounded=False, how="left")
    features, landed, announced = field_count(F.col("_line1")) - 2, F.col("Landed_Lines"), F.col("Announced_Lines")
    reason = (
        F.when(F.col("_line1").isNull(), "no first line")
        .when(features < 1, "no feature")
        .when(features > MAX_FEATURES, "too many features")
        .when(landed < announced, "lines missing")
        .when(landed > announced, "too many lines")
    )
    return deliveries.select(FILE, "Landed_At", features.cast("int").alias("N_Features"), reason.alias("Reason"))


def publish_release(lines: DataFrame, notes: DataFrame, rules: dict[str, str], folder: str) -> DataFrame:
    """Write a release to ``folder`` and return its report, read back.

    Each file counts with its latest sound delivery.  ``held-back`` lists the files
    that have none, with what is wrong with their latest delivery; ``problem-lines``
    the lines that were filled, cut or skipped; ``report`` is the report as CSV.  A
    report that breaks a promise raises ``ValueError`` and isn't written.  A folder
    that holds a release already is left as it is and the job fails.
    """
    sound = F.col("Reason").isNull()
    per_file = judged_deliveries(lines, notes).groupBy(FILE).agg(
        F.count(F.lit(1)).alias("Deliveries"),
        F.min("Landed_At").alias("First_Landed_At"),
        F.max(F.when(sound, F.struct("Landed_At", "N_Features"))).alias("_chosen"),
        F.max(F.struct("Landed_At", "Reason")).alias("_latest"),
    )
    per_file = materialize(per_file)
    held_back = per_file.where("_chosen is null").select(FILE, "Deliveries", "_latest.*")
    held_back.write.parquet(f"{folder}/held-back")

    files = per_file.where("_chosen is not null").select(FILE, "_chosen.*", "First_Landed_At", F.lit(True).alias("Accepted"))
    chosen = latest_lines(lines, files)
    line_problems(chosen).write.parquet(f"{folder}/problem-lines")

    values = long_features(parse_lines(chosen))
    report = materialize(apportion(long_totals(values, rules), [NAME], [VALUE], bounded_groups=True))
    check_shares(report, values)
    write_report_csv(report, f"{folder}/report", order=[NAME, F.desc_nulls_last("Total"), VALUE])
    return read_report_csv(lines.sparkSession, f"{folder}/report")


def release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the report over a folder's delivered files."""
    lines, notes = read_table(spark, data_dir, INPUT_LINES), read_table(spark, data_dir, DELIVERY_NOTES)
    return publish_release(lines, notes, delivered_rules(spark, data_dir), job_folder(spark, "release"))
