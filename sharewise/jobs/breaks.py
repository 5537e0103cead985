"""Days on which a value's daily share moved to a lasting new level.

The days are cut into segments of at least a week, so that the squared distances
from the segments' means plus a price per cut are least.  The price follows the
usual change from one day to the next, so that noise alone isn't worth a cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.jobs.delivered import utc_day
from sharewise.jobs.tables import FEATURE_CHANGES, read_table
from sharewise.operators.checkpoints import materialize
from sharewise.operators.totals import NAME, VALUE, long_form

LEAST_DAYS = 7
#: Costs closer than this part of all squared distances count as equal.
ROUNDING = 1e-10


def segment_starts(shares: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Positions at which a new segment starts, the first one's left out.

    Of equally good cuts, the fewest and then the earliest are taken.
    """
    n = len(shares)
    noise = np.square(np.diff(shares)).mean() / 2 if n >= 2 * least else 0.0
    if noise == 0:
        return []
    price = 4 * noise * math.log(n)
    centred = shares - shares.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred * centred))
    # From the last day back: the least cost of the days from each one on, and where its segment ends.
    cost, end = np.full(n + 1, np.inf), np.full(n + 1, n)
    cost[n] = -price
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        costs = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + cost[ends]
        cost[start] = costs.min()
        good = ends[costs <= cost[start] + ROUNDING * squares[n]]
        end[start] = n if good[-1] == n else good[0]
    starts = [int(end[0])]
    while starts[-1] < n:
        starts.append(int(end[starts[-1]]))
    return starts[:-1]


def share_breaks(changes: DataFrame, features: list[str]) -> DataFrame:
    """``Feature_Name, Feature_Value, Break_Day, Share_Before, Share_After``: one row per lasting change.

    Shares are those of a UTC day's inserts and updates; null is a value, repeated
    changes count once, and days without any are left out.
    """
    written = changes.where("op != 'delete'").dropDuplicates(["Id", "changed_at"]).withColumn("Day", utc_day(F.col("changed_at")))
    counts = materialize(long_form(written, features, carry=["Day"]).groupBy("Day", NAME, VALUE).agg(F.count(F.lit(1)).alias("n")))
    # Every row has one value of the first feature, so these add up to the day's rows.
    totals = counts.where(F.col(NAME) == features[0]).groupBy("Day").agg(F.sum("n").alias("_rows"))
    days = [row.Day for row in totals.select("Day").orderBy("Day").collect()]  # one per calendar day
    position = {day: at for at, day in enumerate(days)}

    def breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, value, on, held in batch.itertuples(index=False):
                shares = np.zeros(len(days))
                shares[[position[day] for day in on]] = held
                starts = segment_starts(shares)
                levels = [float(part.mean()) for part in np.split(shares, starts)]
                found += [(name, value, days[at], *pair) for at, pair in zip(starts, zip(levels, levels[1:]))]
            yield pd.DataFrame(found, columns=[NAME, VALUE, "Break_Day", "Share_Before", "Share_After"])

    shares = counts.join(F.broadcast(totals), "Day").groupBy(NAME, VALUE).agg(
        F.collect_list(F.struct("Day", (F.col("n") / F.col("_rows")).alias("share"))).alias("_days")
    )
    schema = f"{NAME} string, {VALUE} string, Break_Day date, Share_Before double, Share_After double"
    return shares.select(NAME, VALUE, "_days.Day", "_days.share").mapInPandas(breaks, schema)


def feature_share_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the daily shares of a folder's row changes."""
    changes = read_table(spark, data_dir, FEATURE_CHANGES)
    return share_breaks(changes, [c for c in changes.columns if c not in ("Id", "changed_at", "op", "N")])
