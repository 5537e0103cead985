"""Delivered files: latest delivery per file, width detection and parsing.

Input is a table of delivered lines ``(source_file, line_no, landed_at, line)``.
A file may be delivered more than once; a later delivery repeats the file and
replaces the earlier one as a whole.  A file's width comes from line 1 of its
latest delivery: ``fields - 2`` features between the id and the measure.

Per-file figures come from a two-step aggregation (per delivery, then per
file) and are joined back to the lines.  They are saved first, one row per file,
so Spark knows how small they are and joins the lines where they lie; shuffled
by file, all lines of a large file would go to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharewise.functions.fields import (
    MAX_FEATURES,
    feature_name,
    field_count,
    parse_int,
    split_fields,
)
from sharewise.operators.checkpoints import saved
from sharewise.operators.joins import attach

FILE = "source_file"


def delivery_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file, Landed_At, First_Landed_At, Deliveries,
    N_Fields, N_Features, Accepted``.

    ``Landed_At`` is the latest delivery; ``N_Fields`` counts the fields of its
    line 1 (commas inside quotes do not count); ``Accepted`` means 1 to 26
    features.
    """
    # Hash aggregation over all lines (fixed-width buffers only), then line 1
    # of each latest delivery from the one-row-per-delivery subset.
    per_delivery = lines.groupBy(FILE, "landed_at").agg(F.count(F.lit(1)).alias("_lines"))
    files = per_delivery.groupBy(FILE).agg(
        F.max("landed_at").alias("Landed_At"),
        F.min("landed_at").alias("First_Landed_At"),
        F.count(F.lit(1)).cast("int").alias("Deliveries"),
    )
    first_lines = lines.filter(F.col("line_no") == 1).select(
        F.col(FILE).alias("_file"), F.col("landed_at").alias("_at"), F.col("line").alias("_line1")
    )
    files = files.join(
        first_lines,
        F.col(FILE).eqNullSafe(F.col("_file")) & (F.col("Landed_At") == F.col("_at")),
        "left",
    ).drop("_file", "_at")
    n_fields = field_count(F.col("_line1"))
    return files.select(
        FILE,
        "Landed_At",
        "First_Landed_At",
        "Deliveries",
        n_fields.alias("N_Fields"),
        (n_fields - 2).cast("int").alias("N_Features"),
        ((n_fields - 2 >= 1) & (n_fields - 2 <= MAX_FEATURES)).alias("Accepted"),
    )


def latest_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lines of each file's latest delivery, with the file's figures attached."""
    files = saved(delivery_files(lines) if files is None else files, "latest-deliveries")
    joined = attach(lines, files.withColumnRenamed("Landed_At", "_latest"), [FILE], bounded=False)
    latest = joined.filter(F.col("landed_at") == F.col("_latest")).drop("landed_at")
    return latest.withColumnRenamed("_latest", "Landed_At")


def parse_lines(latest: DataFrame) -> DataFrame:
    """Parse the non-blank lines of accepted files at their file's width.

    ``source_file, line_no, Id, Features (array of exactly w strings), N`` plus
    the file's ``Landed_At`` / ``First_Landed_At``.  Missing fields are null,
    extra fields are ignored, ``N`` is null unless an int.
    """
    w = F.col("N_Features")
    fields = split_fields(F.col("line"))
    rows = latest.filter(F.col("Accepted") & (F.col("line") != "")).withColumn("_fields", fields)
    # Fields 2..w+1, padded with nulls to exactly w (no per-element lookups,
    # which the optimizer would turn into one split per element).
    present = F.slice(F.col("_fields"), 2, w)
    padding = F.array_repeat(F.lit(None).cast("string"), F.greatest(w - F.size(present), F.lit(0)))
    features = F.concat(present, padding)
    measure = F.try_element_at(F.col("_fields"), (w + 2).cast("int"))
    return rows.select(
        FILE,
        "line_no",
        F.col("_fields")[0].alias("Id"),
        features.alias("Features"),
        parse_int(measure).alias("N"),
        "Landed_At",
        "First_Landed_At",
    )


def problems_by_line(latest: DataFrame) -> DataFrame:
    """``source_file, line_no, Problems`` of every line of the accepted files.

    Problems: ``blank``, ``short`` and ``long`` (field count against the file's
    width), ``null_id``, ``null_measure`` (measure field present but empty)
    and ``bad_measure`` (present, not an int).  A clean line has an empty array.
    """
    # Split in a projection of its own: every check reads the same fields.
    split = latest.filter(F.col("Accepted")).select(
        FILE, "line_no", "line", "N_Features", split_fields(F.col("line")).alias("_fields")
    )
    w2 = F.col("N_Features") + 2
    fields = F.col("_fields")
    n = F.size(fields)
    measure = F.try_element_at(fields, w2.cast("int"))
    blank = F.col("line") == ""
    present = ~blank & (n >= w2)
    checks = F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & (n < w2), F.lit("short")),
        F.when(n > w2, F.lit("long")),
        F.when(~blank & fields[0].isNull(), F.lit("null_id")),
        F.when(present & measure.isNull(), F.lit("null_measure")),
        F.when(present & measure.isNotNull() & parse_int(measure).isNull(), F.lit("bad_measure")),
    )
    return split.select(FILE, "line_no", F.filter(checks, lambda c: c.isNotNull()).alias("Problems"))


def line_problems(latest: DataFrame) -> DataFrame:
    """``source_file, line_no, Problem``: one row per line and problem found."""
    return problems_by_line(latest).select(FILE, "line_no", F.explode("Problems").alias("Problem"))


def long_features(parsed: DataFrame, keep: list[str] | tuple[str, ...] = (FILE,)) -> DataFrame:
    """One row per parsed line and feature position: ``keep..., Id, N,
    Feature_Name, Feature_Value`` (``Feature_A`` is position 1)."""
    # The outer form keeps the optimizer from inferring a size filter that it
    # would copy, parse expression and all, below the delivery join; accepted
    # files always have at least one feature, so it adds no rows.
    exploded = parsed.select(*keep, "Id", "N", F.posexplode_outer("Features").alias("_pos", "Feature_Value"))
    return exploded.select(*keep, "Id", "N", feature_name(F.col("_pos")).alias("Feature_Name"), "Feature_Value")
