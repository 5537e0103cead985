"""Dropping lines that a site repeats on many of its pages.

A line is boilerplate of a site when more than ``MAX_SHARE`` of the site's
distinct texts contain it, and at least ``MIN_PAGES`` do (so that a site of one or
two pages keeps its text).  Lines are compared without surrounding blanks, by
their hash and length within the site.

Copies of an article don't make its lines boilerplate.  Pages with the same lines
count as one text.  So do edited copies, for the lines they share: where repeated
lines make up ``COPIED`` of a page's article, the page stands for the least of them,
which it has in common with nearly all other copies.  Lines on over ``MOST`` of the
site's texts, such as menus, belong to no article, so a site of short pages under a
long menu loses the menu.

A site with L lines on the average page has at most L / MAX_SHARE such lines,
however many pages it has, so they fit in one row per site.  Only built-in
Spark expressions are used.

Pages without a site form one site together with those whose site is empty.
Blank lines and null texts stay as they are; a page of nothing but boilerplate
stays with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import read, saved

MAX_SHARE = 0.005
MIN_PAGES = 5
#: Share of an article's characters in repeated lines from which it counts as an edited copy.
COPIED = 0.8
MOST = 0.5
#: The low bits of a line's key hold its length.
LENGTH = (1 << 16) - 1


def _key(line: Column) -> Column:
    length = F.least(F.length(F.trim(line)), F.lit(LENGTH)).cast("long")
    return F.xxhash64(F.trim(line)).bitwiseAND(F.lit(~LENGTH)).bitwiseOR(length)


def _characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line.bitwiseAND(F.lit(LENGTH)))


def site_boilerplate(
    pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """One row per site that has boilerplate: the hashes of those lines."""
    filled = F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line) != "")
    of_site = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site")
    texts = saved(pages.select(of_site, F.array_distinct(F.transform(filled, _key)).alias("lines")).distinct(), "site-texts")
    totals = texts.groupBy("site").agg(F.count(F.lit(1)).alias("texts"))

    def common(lines: DataFrame) -> DataFrame:
        """One row per site with those of its lines that enough rows have."""
        counts = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("with_line")).where(F.col("with_line") >= min_pages)
        counts = counts.join(totals, "site").where(F.col("with_line") > F.col("texts") * max_share)
        on_most = F.when(F.col("with_line") > F.col("texts") * MOST, F.col("line"))
        return counts.groupBy("site").agg(F.collect_list("line").alias("boilerplate"), F.collect_list(on_most).alias("on_most"))

    repeated = saved(common(texts.select("site", F.explode("lines").alias("line"))), "site-repeated")
    found = texts.join(repeated, "site").select("site", "lines", "on_most", F.array_intersect("lines", "boilerplate").alias("found"))
    article, shared = F.array_except("lines", "on_most"), F.array_except("found", "on_most")
    copied = (F.size(shared) > 0) & (_characters(shared) >= COPIED * _characters(article))
    origin = F.when(copied, F.array_min(shared)).otherwise(F.xxhash64("lines")).alias("origin")
    return common(found.select("site", origin, F.explode("found").alias("line")).distinct()).drop("on_most")


def drop_site_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    counted: str | None = "dropped_lines",
) -> DataFrame:
    """``pages`` with the boilerplate lines of their sites dropped from ``text``.

    The column ``counted`` tells how many lines each page lost, in place of one of
    that name; without a name, the columns stay as they are.
    """
    known = saved(site_boilerplate(pages, site, text, max_share, min_pages), "site-boilerplate")
    rows = pages.select(
        F.struct("*").alias("_row"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site")
    ).join(known.select(F.struct("*").alias("_known")), F.col("_site") == F.col("_known.site"), "left")
    lines = F.split(F.col("_row").getField(text), "\n")
    rows = rows.select("_row", "_known", F.array_intersect(F.transform(lines, _key), "_known.boilerplate").alias("_found"))
    kept = F.filter(lines, lambda line: ~F.array_contains("_found", _key(line)) | (F.trim(line) == ""))
    rows = rows.select("_row", F.when(F.size("_found") > 0, kept).alias("_kept"))
    value = F.col("_row").getField(text)
    columns = [
        (F.coalesce(F.array_join("_kept", "\n"), value) if c == text else F.col("_row").getField(c)).alias(c)
        for c in pages.columns
        if counted is None or c.lower() != counted.lower()
    ]
    if counted is None:
        return rows.select(*columns)
    lost = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(F.split(value, "\n")) - F.size("_kept"))
    return rows.select(*columns, lost.cast("long").alias(counted))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a data folder without its source's boilerplate lines."""
    return drop_site_lines(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
