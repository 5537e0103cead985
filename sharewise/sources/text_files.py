"""Delivered files read as plain text, one row per line, with line numbers.

The landing folder holds one folder per delivery,
``source_file=<name>/landed_at_us=<microseconds>/``, with the file's text in
it.  Spark reads the text in splits; a line's number is its position within
its split plus the number of lines in the file's earlier splits.  Positions
come from ``monotonically_increasing_id`` (consecutive within a split, which a
task reads in order), and the per-split line counts are one small aggregate
row per split, so no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXT_SCHEMA = "value string, source_file string, landed_at_us bigint"


def _deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _splits(spark.read.schema(TEXT_SCHEMA).text(root), F.col("source_file"), F.col("landed_at_us"))


def _splits(text: DataFrame, name: Column, landed_at_us: Column) -> tuple[DataFrame, DataFrame]:
    """Lines tagged with their split and position, and one row per split with
    its first position and the number of lines before it in its file."""
    tagged = text.select(
        name.alias("source_file"),
        landed_at_us.alias("landed_at_us"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    # The lines and the split figures are two scans of the files; a split's
    # positions are the same in every scan (and in a retried task), as splits
    # are laid out from the same file listing and read in order.
    splits = tagged.groupBy("source_file", "landed_at_us", "_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return tagged, splits


def _numbered(tagged: DataFrame, splits: DataFrame) -> DataFrame:
    numbered = tagged.join(splits.select("_path", "_block", "_first", "_before"), ["_path", "_block"])
    return numbered.select(
        "source_file",
        "landed_at_us",
        (F.col("_pos") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        "value",
    )


def delivered_text(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, landed_at_us, line_no, value`` for every line of every
    delivery under ``root``: the text unchanged, blank lines included."""
    return _numbered(*_deliveries(spark, root))


def latest_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, line_no, value`` of each file's latest delivery.

    The latest delivery of each file is found from the split figures (a few
    rows per file), and only its splits are numbered and kept.
    """
    tagged, splits = _deliveries(spark, root)
    latest = splits.groupBy(F.col("source_file").alias("_file")).agg(F.max("landed_at_us").alias("_latest"))
    kept = splits.join(
        latest,
        (F.col("source_file") == F.col("_file")) & (F.col("landed_at_us") == F.col("_latest")),
        "left_semi",
    )
    return _numbered(tagged, kept).select("source_file", "line_no", "value")


def plain_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, landed_at, line`` of plain text files.

    ``path`` is a file, a folder (read with its subfolders) or a glob.  A file
    goes by its full path and landed when it was last modified.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    landed = F.unix_micros("_metadata.file_modification_time")
    numbered = _numbered(*_splits(text, F.col("_metadata.file_path"), landed))
    return numbered.select(
        "source_file", "line_no", F.timestamp_micros("landed_at_us").alias("landed_at"), F.col("value").alias("line")
    )
