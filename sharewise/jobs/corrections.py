"""Feature values that look like misspellings of a more frequent value.

Values are compared in normalized form (Unicode form, blanks and case folded).
Forms one character apart are found through an index of forms with one character
deleted (of halves, for long forms), not by comparing all values.  Only frequent values are indexed as possible
corrections.  Only values with the same digits can match, so codes whose digits no
other value has drop out before anything is normalized, compared or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.functions.normalize import normalized
from sharewise.jobs.tables import FEATURE_TABLE, read_table, typed_features
from sharewise.operators.checkpoints import materialize, saved
from sharewise.operators.totals import NAME, VALUE, long_form

#: How many times more rows a value needs to correct one that is spelt otherwise.
TIMES = 10
#: From this length on, forms are compared by halves instead of by every deleted character.
LONG = 24


def _deletion_keys(form: Column, correction: bool) -> Column:
    """Hashes that two forms share when they are one character apart, whichever of them is longer."""
    whole, shorter = ("whole", "shorter") if correction else ("shorter", "whole")

    def without(at: Column) -> Column:
        rest = F.concat(F.substring(form, F.lit(1), at), F.substring(form, at + 2, F.length(form)))
        return F.array(F.xxhash64(F.lit(shorter), rest), F.xxhash64(at, rest))

    places = F.sequence(F.lit(0), F.length(form) - 1)
    return F.concat(F.array(F.xxhash64(F.lit(whole), form)), F.flatten(F.transform(places, without)))


def _half_keys(form: Column, correction: bool) -> Column:
    """The same for long forms: one edit leaves the first or the last half of the shorter form as it is."""

    def halves(longer: int) -> Column:
        # ``longer``: by how much the correction is longer than the form that it corrects.
        shorter = F.length(form) - (max(longer, 0) if correction else max(-longer, 0))
        half = F.floor(shorter / 2).cast("int")
        return F.array(
            F.xxhash64(F.lit(longer), shorter, F.lit("first"), F.substring(form, F.lit(1), half)),
            F.xxhash64(F.lit(longer), shorter, F.lit("last"), F.substring(form, F.length(form) - half + 1, half)),
        )

    return F.concat(*map(halves, (-1, 0, 1)))


def _keys(form: Column, correction: bool) -> Column:
    """Forms of about ``LONG`` characters have both kinds of keys, so that they meet shorter and longer ones."""
    none = F.array().cast("array<bigint>")
    short = F.when(F.length(form) <= LONG + 1, _deletion_keys(form, correction)).otherwise(none)
    return F.array_distinct(F.concat(short, F.when(F.length(form) >= LONG, _half_keys(form, correction)).otherwise(none)))


def with_shared_digits(counts: DataFrame) -> DataFrame:
    """``counts`` with their ``digits``, without values whose digits no other value of the feature has.

    A value has the same digits as its normalized form, so these are values that nothing can correct.
    """
    values = materialize(counts.withColumn("digits", F.regexp_replace(VALUE, "[^0-9]", "")))
    shared = values.groupBy(NAME, "digits").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") > 1)
    # Saved, so that Spark knows its size before it plans the join: values are shuffled only if it is large.
    return values.join(saved(shared.select(NAME, "digits"), "shared-digits"), [NAME, "digits"], "left_semi")


def suggested_values(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """``Feature_Name, Feature_Value, Suggested_Value, Value_Rows, Suggested_Rows``.

    ``counts`` has each value once with its ``rows``.  Values that are null or
    become empty take no part.
    """
    form = F.col("form")
    # Filtered only once saved: Spark would move the filter, and with it the normalizing, to before the join.
    values = materialize(with_shared_digits(counts).withColumn("form", normalized(F.col(VALUE)))).where("form is not null")
    rank = F.struct((-F.col("rows")).alias("less"), F.col(VALUE).alias("value"))
    tops = values.groupBy(NAME, "digits", "form").agg(F.min(rank).alias("top"))

    frequent = tops.where(-F.col("top.less") >= times)
    rare = tops.join(frequent.select(NAME, "digits").distinct(), [NAME, "digits"], "left_semi")
    near = rare.select(NAME, "digits", "form", F.explode(_keys(form, correction=False)).alias("key")).join(
        frequent.select(NAME, "digits", F.col("form").alias("other"), F.col("top").alias("near"), F.explode(_keys(form, correction=True)).alias("key")),
        [NAME, "digits", "key"],
    )
    near = near.where(F.levenshtein("form", "other", 1) == 1).groupBy(NAME, "digits", "form").agg(F.min("near").alias("near"))

    both = values.join(tops, [NAME, "digits", "form"]).join(near, [NAME, "digits", "form"], "left")
    same_form = F.when(F.col("top.value") != F.col(VALUE), F.col("top"))
    one_apart = F.when(-F.col("near.less") >= times * F.col("rows"), F.col("near"))
    best = both.select(NAME, VALUE, "rows", F.least(same_form, one_apart).alias("best")).where("best is not null")
    return best.select(NAME, VALUE, F.col("best.value").alias("Suggested_Value"), F.col("rows").alias("Value_Rows"), (-F.col("best.less")).alias("Suggested_Rows"))


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable corrections of all features of the typed rows."""
    rows = read_table(spark, data_dir, FEATURE_TABLE)
    long = long_form(rows, typed_features(rows), carry=[]).where(F.col(VALUE).isNotNull())
    return suggested_values(long.groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias("rows")))
