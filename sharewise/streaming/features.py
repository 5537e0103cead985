"""The distribution report maintained over a stream of appended typed rows.

The job keeps two tables, which grow with the number of distinct values and ids
and are only ever aggregated and joined, so no task holds them in memory:

* ``parts/batch=<id>``: what a batch adds, one row per feature and value, for
  ``count_distinct`` features one per value and id;
* ``totals/<0 or 1>``: the figures of every value after the last two batches.

A batch adds its part to the figures of the batch before.  An id counts only if no
earlier part has it with that value, however often it arrives.  A batch that is run
again after a restart reads the same tables and rewrites its own, so nothing is
lost or counted twice.  The report is published after each batch and equals the
batch report over every row seen.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharewise.operators.apportion import rounding_steps
from sharewise.operators.joins import attach
from sharewise.operators.rules import COUNT, COUNT_DISTINCT, SUM, check_rules
from sharewise.operators.totals import NAME, VALUE, feature_columns, long_form
from sharewise.streaming.sources import job_folder, parquet_stream

PARTS_SCHEMA = f"{NAME} string, {VALUE} string, id string, sum bigint, count bigint, batch int"
TOTALS_SCHEMA = f"{NAME} string, {VALUE} string, sum bigint, count bigint, ids bigint"


def batch_part(rows: DataFrame, features: Sequence[str], distinct: Sequence[str], id_col: str = "Id", measure: str = "N") -> DataFrame:
    """What ``rows`` add: sum and count per feature and value, and per id for the ``distinct`` features."""
    long = long_form(rows, features, carry=[id_col, measure])
    own_id = F.when(F.col(NAME).isin(list(distinct)), F.col(id_col).cast("string"))
    return long.groupBy(NAME, VALUE, own_id.alias("id")).agg(
        F.sum(F.col(measure).cast("bigint")).alias("sum"), F.count(id_col).alias("count")
    )


def added_totals(part: DataFrame, earlier: DataFrame | None, before: DataFrame | None) -> DataFrame:
    """The figures ``before`` a batch plus its ``part``; ids that ``earlier`` parts have with a value count no more."""
    new = F.col("id").isNotNull()
    if earlier is not None:
        known = earlier.where("id IS NOT NULL").select(NAME, VALUE, "id").distinct().withColumn("_known", F.lit(True))
        part = attach(part, known, [NAME, VALUE, "id"], bounded=False, how="left")
        new = new & F.col("_known").isNull()
    rows = part.select(NAME, VALUE, "sum", "count", new.cast("bigint").alias("ids"))
    if before is not None:
        rows = rows.unionByName(before)
    return rows.groupBy(NAME, VALUE).agg(*[F.sum(c).alias(c) for c in ("sum", "count", "ids")])


def start_distribution_stream(
    rows: DataFrame,
    rules: Mapping[str, str],
    folder: str,
    *,
    features: Sequence[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job that keeps ``folder/report`` (parquet) current.

    ``folder`` also holds the job's tables and its checkpoint.  ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (default: process what is there now,
    then stop).
    """
    features = list(features or feature_columns(rows))
    check_rules(features, rules)
    for feature in features:
        if rules[feature] not in (SUM, COUNT, COUNT_DISTINCT):
            raise ValueError(f"rule {rules[feature]!r} of {feature} cannot be kept in a stream")
    of_rule = {rule: [f for f in features if rules[f] == rule] for rule in (SUM, COUNT, COUNT_DISTINCT)}
    spark = rows.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = os.path.join(folder, "parts")
        batch_part(batch, features, of_rule[COUNT_DISTINCT]).write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")
        every = spark.read.schema(PARTS_SCHEMA).parquet(parts)
        earlier = before = None
        if batch_id:
            earlier = every.where(F.col("batch") < batch_id)
            before = spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/totals/{(batch_id - 1) % 2}")
        current = f"{folder}/totals/{batch_id % 2}"
        added_totals(every.where(F.col("batch") == batch_id), earlier, before).write.mode("overwrite").parquet(current)

        name = F.col(NAME)
        total = F.when(name.isin(of_rule[SUM]), F.col("sum")).when(name.isin(of_rule[COUNT]), F.col("count")).otherwise(F.col("ids"))
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(current).select(NAME, VALUE, total.alias("Total"))
        steps = rounding_steps(totals, [NAME], [VALUE], bounded_groups=True, reuse_totals=False)
        steps.select(NAME, VALUE, "Total", "Percentage").write.mode("overwrite").parquet(f"{folder}/report")

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def streamed_distribution(
    spark: SparkSession,
    source: str,
    rules: Mapping[str, str],
    *,
    files_per_batch: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run the stream over what ``source`` holds now and read the published report.

    ``folder`` keeps the job's tables, checkpoint and report; running again with
    the same folder resumes from the saved progress.
    """
    folder = folder or job_folder(spark, "distribution")
    rows = parquet_stream(spark, source, files_per_batch=files_per_batch)
    start_distribution_stream(rows, rules, folder).awaitTermination()
    return spark.read.parquet(os.path.join(folder, "report"))
