"""Report on headerless CSV files from one command.

    python -m sharewise.jobs.csv_files INPUT OUTPUT --checkpoints FOLDER

or the same arguments after ``spark-submit sharewise/jobs/csv_files.py``.  Each
file is read at the width of its first line.  OUTPUT gets one folder per input
file with its report as one CSV file; an OUTPUT that exists is left as it is and
the command fails.  Files that have no feature or too many are named and skipped.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.functions.fields import MAX_FEATURES
from sharewise.jobs.delivered import file_reports
from sharewise.operators.rules import SHIPPED_RULES, rules_from_table
from sharewise.operators.totals import NAME, VALUE
from sharewise.sources.csv import REPORT_SCHEMA, read_report_csv, write_report_csv
from sharewise.sources.deliveries import FILE, delivery_files
from sharewise.sources.text_files import plain_file_lines

SHOWN = 100


def refused(lines: DataFrame) -> DataFrame:
    """``source_file, N_Features`` of the files that cannot be read for their width."""
    return delivery_files(lines).where(~F.coalesce("Accepted", F.lit(False))).select(FILE, "N_Features").orderBy(FILE)


def write_file_reports(lines: DataFrame, output: str, rules: Mapping[str, str]) -> DataFrame:
    """Write each file's report below ``output`` and return all of them, read back."""
    order = [FILE, NAME, F.desc_nulls_last("Total"), VALUE]
    write_report_csv(file_reports(lines, dict(rules)), output, order=order, partition_by=[FILE])
    written = read_report_csv(lines.sparkSession, output, f"{REPORT_SCHEMA}, {FILE} string")
    return written.orderBy(*order)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Report the value shares of every feature of headerless CSV files.")
    parser.add_argument("input", help="a CSV file, a folder of them or a glob")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument("--rules", help="CSV with the header Feature_Name,Rule; without it, the rules of Feature_A to C")
    parser.add_argument("--checkpoints", help="folder that all executors reach, unless spark.checkpoint.dir is set")
    options = parser.parse_args(arguments)

    builder = SparkSession.builder.appName("feature reports")
    if options.checkpoints:
        builder = builder.config("spark.checkpoint.dir", options.checkpoints)
    spark = builder.getOrCreate()
    rules = rules_from_table(spark.read.csv(options.rules, header=True)) if options.rules else SHIPPED_RULES

    lines = plain_file_lines(spark, options.input)
    for row in refused(lines).toLocalIterator():
        print(f"refused {row[FILE]}: {row['N_Features']} features, not 1 to {MAX_FEATURES}")
    write_file_reports(lines, options.output, rules).show(SHOWN, truncate=False)


if __name__ == "__main__":
    main()
