"""Stream jobs: the result after the last batch equals the batch report, and a
stop and restart from saved progress neither loses nor repeats input."""

import datetime as dt
import os

from sharewise import feature_distribution
from sharewise.streaming.features import streamed_distribution

RULES = {"Feature_A": "sum", "Feature_B": "count", "Feature_C": "count_distinct"}
ROW_SCHEMA = "Id string, Feature_A string, Feature_B string, Feature_C string, N int"
LINE_SCHEMA = "source_file string, line_no bigint, landed_at timestamp, line string"

# Odd rows on purpose: null ids and values, repeated ids, a row repeated
# exactly, null measures and a value that differs only by a trailing blank.
BATCHES = [
    [("1", "a", "x", "p", 5), ("2", "a", "y", "p", 3), (None, "b", "x", "q", 7), ("3", None, None, None, None)],
    [("1", "a", "x", "p", 5), ("1", "a", "x", "p", 5), ("4", "b ", "y", "p", 0), ("2", "c", "z", "q", None)],
    [("5", "c", "z", None, 2), (None, None, "x", "q", 1), ("4", "b", "y", "r", 9)],
]


def _land(df, folder):
    """Add one parquet file to a landing folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_distribution_stream_matches_batch_after_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "rows")
    folder = os.path.join(scratch_dir, "job")
    for rows in BATCHES[:2]:
        _land(spark.createDataFrame(rows, ROW_SCHEMA), source)
    first = streamed_distribution(spark, source, RULES, files_per_batch=1, folder=folder)
    _same(first, feature_distribution(spark.read.parquet(source), RULES))

    # More rows land while the job is stopped; the restarted job takes only them.
    _land(spark.createDataFrame(BATCHES[2], ROW_SCHEMA), source)
    again = streamed_distribution(spark, source, RULES, files_per_batch=1, folder=folder)
    everything = spark.read.parquet(source)
    assert everything.count() == sum(len(b) for b in BATCHES)
    _same(again, feature_distribution(everything, RULES))


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


T0 = dt.datetime(2026, 9, 1, 8, 0, 0)
T1 = dt.datetime(2026, 9, 2, 8, 0, 0)
T2 = dt.datetime(2026, 9, 3, 8, 0, 0)

FIRST = [
    ("f1.csv", 1, T0, "1, FA-1, FB-1, 10"),
    ("f1.csv", 2, T0, "2, FA-2, FB-1, 5"),
    ("f1.csv", 3, T0, ""),
    ("f2.csv", 1, T0, '7, "FD-2, bulk", 4'),
    ("f2.csv", 2, T0, "8, fa-2, oops"),
    ("f4.csv", 1, T0, "11, FA-9, 6"),
]
# f1 redelivered with changed content (later landed_at); f3 new.
SECOND = [
    ("f1.csv", 1, T1, "1, FA-1, FB-2, 1"),
    ("f1.csv", 2, T1, "3, FA-3, , 2"),
    ("f3.csv", 1, T1, "9, FA-1, 3"),
]
# A late copy of f2's first delivery, an older f1 delivery arriving last and
# an unreadable redelivery of f4.
THIRD = [
    ("f2.csv", 1, T2, '7, "FD-2, bulk", 4'),
    ("f2.csv", 2, T2, "8, fa-2, oops"),
    ("f1.csv", 1, T0, "1, FA-1, FB-1, 10"),
    # f4 redelivered too wide to read: it leaves the reports.
    ("f4.csv", 1, T2, ", ".join(["11"] + [f"v{i}" for i in range(27)] + ["6"])),
]


def test_distribution_stream_keeps_no_values_in_memory(spark, scratch_dir):
    source = os.path.join(scratch_dir, "rows")
    folder = os.path.join(scratch_dir, "job")
    for rows in BATCHES:
        _land(spark.createDataFrame(rows, ROW_SCHEMA), source)
    report = streamed_distribution(spark, source, RULES, files_per_batch=1, folder=folder)
    _same(report, feature_distribution(spark.read.parquet(source), RULES))
    # A state store would hold every value and id in the executors.
    assert not os.path.exists(os.path.join(folder, "checkpoint", "state"))


def _folders(path):
    return [name for name in os.listdir(path) if "=" in name]
