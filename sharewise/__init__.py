"""sharewise: categorical distribution reports on Spark.

For every categorical feature of a table, total each value under the
feature's rule (sum of a measure, count of ids, distinct ids, ...) and report
each value's share of the feature total, rounded to thousandths so that the
shares of every feature add up to exactly 1.

Everything is expressed as lazy Spark DataFrame / SQL plans; the caller owns
the SparkSession.
"""

from sharewise.operators.apportion import apportion, rounding_steps
from sharewise.operators.rules import Rule, rules_from_table
from sharewise.operators.totals import feature_totals
from sharewise.plans.distribution import feature_distribution

__all__ = [
    "Rule",
    "apportion",
    "feature_distribution",
    "feature_totals",
    "rounding_steps",
    "rules_from_table",
]
