"""The feature distribution report and its variants.

``feature_distribution`` is the flagship: totals of every feature value under
its rule and each value's share of the feature total, in thousandths that add
up to exactly 1 per feature.  It is one lazy plan: scan, unpivot, partial and
final aggregation, per-feature figures broadcast back, project.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sharewise.operators.apportion import apportion
from sharewise.operators.rules import Rule
from sharewise.operators.totals import NAME, VALUE, feature_columns, feature_totals

REPORT_COLUMNS = ["Feature_Name", "Feature_Value", "Total", "Percentage"]


def feature_distribution(
    df: DataFrame,
    rules: Mapping[str, Rule],
    features: Sequence[str] | None = None,
    *,
    id_col: str = "Id",
    measure: str = "N",
    by: Sequence[str] = (),
    units: int = 1000,
) -> DataFrame:
    """``by..., Feature_Name, Feature_Value, Total, Percentage``.

    Without ``by`` the number of groups is the number of feature columns, a
    bound known from the schema, so per-feature figures are broadcast.
    """
    by = list(by)
    if features is None:
        features = feature_columns(df, id_col, measure, by)
    totals = feature_totals(df, rules, features, id_col=id_col, measure=measure, by=by)
    return apportion(totals, [*by, NAME], [VALUE], units=units, bounded_groups=not by)
