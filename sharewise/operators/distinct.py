"""Counting distinct ids over any set of parts without reading their rows again.

A part's summary is the ``KEPT`` smallest hashes of its ids.  Summaries of any
parts merge by taking the smallest hashes of all of them.  Up to ``KEPT`` ids are
counted exactly; beyond, the density of the smallest hashes gives the number with
a standard error of ``1 / sqrt(KEPT)``, 0.8 %.  The same ids give the same summary
in any order and however often they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 16_384
#: Hashes are spread over so many groups first, so that no task sorts a whole part.
SPREAD = 64


def id_hash(value: Column) -> Column:
    """A hash between 0 and 2^63; a null id has none."""
    return F.when(value.isNotNull(), F.xxhash64(value).bitwiseAND(F.lit((1 << 63) - 1)))


def smallest_hashes(hashes: DataFrame, part: Sequence[str], kept: int = KEPT) -> DataFrame:
    """``part..., hash``: the ``kept`` smallest distinct hashes of each part."""
    rows = hashes.where("hash is not null").select(*part, "hash").distinct().withColumn("_group", F.col("hash") % SPREAD)
    for keys in ([*part, "_group"], list(part)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= kept)
    return rows.select(*part, "hash")


def estimated_ids(summaries: DataFrame, part: Sequence[str], kept: int = KEPT) -> DataFrame:
    """``part..., ids``: the number of distinct ids behind each part's summary."""
    found = summaries.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.max("hash").alias("largest"))
    density = F.col("largest").cast("double") / float(1 << 63)
    return found.select(*part, F.when(F.col("n") < kept, F.col("n").cast("double")).otherwise((F.col("n") - 1) / density).alias("ids"))
