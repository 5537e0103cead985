"""Reports over a dated log of row changes.

``feature_changes(Id, changed_at, op, Feature_A..., N)`` carries the whole row
with every change; an ``op`` of ``delete`` removes it.  Changes may be repeated
and arrive in any order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.jobs.delivered import utc_month
from sharewise.jobs.tables import FEATURE_CHANGES, read_rules, read_table
from sharewise.operators.rules import SUM
from sharewise.operators.totals import NAME, VALUE
from sharewise.plans.distribution import feature_distribution

MONTH = "Month"


def month_end_rows(changes: DataFrame) -> DataFrame:
    """The rows that were current at the end of each UTC calendar month of the log.

    An id's changes shrink to the last one of each month before anything is
    ordered, so an id with very many changes has at most one row a month.
    """
    last_month = changes.agg(F.max(utc_month(F.col("changed_at")))).first()[0]
    values = [c for c in changes.columns if c not in ("Id", "changed_at")]
    monthly = changes.groupBy("Id", utc_month(F.col("changed_at")).alias("_from")).agg(
        F.max(F.struct("changed_at", *values)).alias("_row")
    )
    following = F.lead("_from").over(Window.partitionBy("Id").orderBy("_from"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last_month).cast("date"))
    kept = monthly.withColumn("_until", until).where("_row.op != 'delete'")
    months = F.explode(F.expr("sequence(_from, _until, interval 1 month)"))
    return kept.select(months.alias(MONTH), "Id", *[f"_row.{c}" for c in values if c != "op"])


def month_end_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's feature report beside that of the month before.

    A value that only one of the two months has keeps its row, with nulls for
    the other month.
    """
    changes = read_table(spark, data_dir, FEATURE_CHANGES)
    rows = month_end_rows(changes)
    features = [c for c in rows.columns if c not in (MONTH, "Id", "N")]
    report = feature_distribution(rows, read_rules(spark, data_dir, features), features, by=[MONTH])
    # Each report row serves its own month and, as the earlier figure, the next one.
    figures = ["Total", "Percentage", "Previous_Total", "Previous_Percentage"]
    total, share = F.col("Total"), F.col("Percentage")
    no_total, no_share = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    roles = [(F.col(MONTH), total, share, no_total, no_share), (F.add_months(MONTH, 1), no_total, no_share, total, share)]
    roles = [F.struct(*[column.alias(name) for column, name in zip(role, [MONTH, *figures])]) for role in roles]
    both = report.select(NAME, VALUE, F.inline(F.array(*roles))).groupBy(MONTH, NAME, VALUE).agg(
        *[F.max(c).alias(c) for c in figures]
    )
    last_month = changes.select(F.max(utc_month(F.col("changed_at")))).scalar()
    change = F.col("Percentage") - F.col("Previous_Percentage")
    return both.where(F.col(MONTH) <= last_month).select(MONTH, NAME, VALUE, *figures, change.alias("Change"))


MOVEMENTS = ["Opening", "Added", "Removed", "Moved_In", "Moved_Out", "Corrected", "Closing"]


def movements(rows: DataFrame, last_month: Column, rules: Mapping[str, str]) -> DataFrame:
    """How each value's amount went from one month's end to the next: ``Month, Feature_Name, Feature_Value`` and ``MOVEMENTS``.

    ``rows`` are those of ``month_end_rows``.  An amount is the measure where the
    feature's rule is ``sum``, else a row counts 1.  Opening + Added - Removed +
    Moved_In - Moved_Out + Corrected = Closing for every row.
    """
    # Each row closes its own month and opens the next one.
    held = F.struct(*rules, "N")
    nothing = F.lit(None).cast(rows.select(held.alias("row")).schema["row"].dataType)
    roles = [(F.col(MONTH), nothing, held), (F.add_months(MONTH, 1), held, nothing)]
    roles = F.array(*[F.struct(month.alias(MONTH), was.alias("was"), now.alias("now")) for month, was, now in roles])
    ends = rows.select("Id", F.inline(roles)).where(F.col(MONTH) <= last_month)
    ends = ends.groupBy(MONTH, "Id").agg(F.max("was").alias("was"), F.max("now").alias("now"))

    def entry(name: str, value: Column, **amounts: Column) -> Column:
        columns = [F.coalesce(amounts.get(m, F.lit(0)), F.lit(0)).cast("bigint").alias(m) for m in MOVEMENTS]
        return F.struct(F.lit(name).alias(NAME), value.alias(VALUE), *columns)

    was, now = F.col("was"), F.col("now")
    new, gone = was.isNull(), now.isNull()
    entries = []
    for name, rule in rules.items():
        before, after = (F.when(end.isNotNull(), F.coalesce(end["N"], F.lit(0)) if rule == SUM else F.lit(1)) for end in (was, now))
        before, after = before.cast("bigint"), after.cast("bigint")
        moved = ~new & ~gone & ~was[name].eqNullSafe(now[name])
        out = entry(name, was[name], Opening=before, Removed=F.when(gone, before), Moved_Out=F.when(moved, before))
        into = entry(name, now[name], Closing=after, Added=F.when(new, after), Moved_In=F.when(moved, before), Corrected=after - before)
        entries += [F.when(~new, out), F.when(~gone, into)]
    entries = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return ends.select(MONTH, F.inline(entries)).groupBy(MONTH, NAME, VALUE).agg(*[F.sum(m).alias(m) for m in MOVEMENTS])


def month_end_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was added, removed, moved between values and corrected in each month of a folder's changes."""
    changes = read_table(spark, data_dir, FEATURE_CHANGES)
    rows = month_end_rows(changes)
    features = [c for c in rows.columns if c not in (MONTH, "Id", "N")]
    last_month = changes.select(F.max(utc_month(F.col("changed_at")))).scalar()
    return movements(rows, last_month, read_rules(spark, data_dir, features))
