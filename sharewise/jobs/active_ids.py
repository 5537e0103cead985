"""How many different rows were changed lately, from a stored summary of each day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.jobs.delivered import utc_day
from sharewise.jobs.tables import FEATURE_CHANGES, read_table
from sharewise.operators.checkpoints import materialize
from sharewise.operators.distinct import estimated_ids, id_hash, smallest_hashes
from sharewise.streaming.sources import job_folder

#: Days of each trailing window, by result column.
WINDOWS = {"Ids_1_Day": 1, "Ids_7_Days": 7, "Ids_28_Days": 28}
SCHEMA = "hash bigint, Day date"


def add_changes(changes: DataFrame, path: str) -> None:
    """Add ``changes`` to the day summaries at ``path``; late ones go to their own day.

    Only the days that have new changes are rewritten.  Changes that are added
    again leave the summaries as they are.
    """
    new = changes.select(id_hash(F.col("Id")).alias("hash"), utc_day(F.col("changed_at")).alias("Day"))
    new = materialize(smallest_hashes(new, ["Day"]))
    try:
        known = changes.sparkSession.read.schema(SCHEMA).parquet(path)
        known = known.join(F.broadcast(new.select("Day").distinct()), "Day").select("Day", "hash")
        new = materialize(smallest_hashes(known.unionByName(new), ["Day"]))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new.repartition("Day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Day").parquet(path)


def trailing_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per calendar day of the summaries at ``path``, the ids changed on it and in the windows up to it."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    first, last = (stored.select(f("Day")).scalar() for f in (F.min, F.max))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("Day"))
    serves = F.array(*[F.struct(F.lit(name).alias("window"), F.lit(days).alias("days")) for name, days in WINDOWS.items()])
    rows = stored.select("Day", "hash", F.inline(serves)).select(
        F.explode(F.sequence("Day", F.date_add("Day", F.col("days") - 1))).alias("Day"), "window", "hash"
    )
    counts = estimated_ids(smallest_hashes(rows, ["Day", "window"]), ["Day", "window"])
    wide = counts.groupBy("Day").agg(*[F.max(F.when(F.col("window") == name, F.col("ids"))).alias(name) for name in WINDOWS])
    return days.join(wide, "Day", "left").select("Day", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in WINDOWS])


def trailing_active_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing counts of a folder's row changes."""
    path = f"{job_folder(spark, 'active-ids')}/days"
    add_changes(read_table(spark, data_dir, FEATURE_CHANGES), path)
    return trailing_ids(spark, path)
