"""Input tables of a data folder, and tables written once for several readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.operators.checkpoints import new_folder, saved

__all__ = ["ascii_lower", "new_folder", "read", "saved", "split_by_key"]

#: 64-bit words in a bitmap of keys; a full bitmap takes about 40 MB in an executor.
BITMAP_WORDS = 1 << 20

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys``, and the rows whose key surely is not.

    ``key`` is a column of 64-bit hashes in both tables.  The rows are told apart
    by a bitmap of bounded size, where they lie, so that a join with the true
    keys moves the first part only.  The fuller the bitmap, the more rows without
    a key are in that part; the result stays right.
    """
    word, bit = F.pmod(key, F.lit(BITMAP_WORDS)), F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = saved(keys.groupBy(word.alias("_word")).agg(F.bit_or(set_bit).alias("_bits")), "key-bitmap")
    looked_up = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    possible = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return looked_up.where(possible).select(rows.columns), looked_up.where(~possible).select(rows.columns)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
