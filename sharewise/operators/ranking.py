"""Gap-free positions within groups, computed without one task per group.

A window ``row_number() OVER (PARTITION BY group ORDER BY ...)`` sends every
row of a group to a single task, which breaks down when one group holds a
large part of the data.  Here the rows are range-partitioned on
``(group, order)`` so a large group spreads over many partitions, each
partition is sorted, and a row's position is

    rows of its group in earlier partitions + its offset inside the partition.

The per-(group, partition) counts form a table of at most
``partitions + groups`` rows.  Range boundaries come from a random sample, so
the sorted, id-tagged rows are written once to the checkpoint folder and both
the counts and the final join read that same copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharewise.operators.checkpoints import materialize
from sharewise.operators.joins import attach


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    bounded_groups: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order`` lists columns sorted ascending; together with ``group`` they must
    identify a row uniquely, which makes the positions deterministic.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_last() for g in group] + [F.col(c).asc_nulls_last() for c in order]
    tagged = (
        df.repartitionByRange(partitions, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), 33))
    )
    tagged = materialize(tagged)
    chunks = tagged.groupBy(*group, "_part").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_chunk_rows")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(
        "_rows_before", F.coalesce(F.sum("_chunk_rows").over(earlier), F.lit(0))
    ).drop("_chunk_rows")
    out = attach(tagged, chunks, [*group, "_part"], bounded=bounded_groups)
    return out.withColumn(
        name, (F.col("_rows_before") + F.col("_row_id") - F.col("_first_id")).cast("bigint")
    ).drop("_row_id", "_part", "_first_id", "_rows_before")
