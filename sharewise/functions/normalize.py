"""Value normalisation: Unicode NFC, surrounding white space, full lower case.

Spark has no built-in Unicode normalisation, so this one step runs as an
Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalize_one(value):
    if value is None:
        return None
    out = unicodedata.normalize("NFC", value).strip().lower()
    return out or None


@F.pandas_udf(StringType())
def _normalize(values: pd.Series) -> pd.Series:
    return values.map(_normalize_one, na_action="ignore").astype(object).where(values.notna(), None)


def normalized(col: Column) -> Column:
    """NFC, then leading/trailing white space removed, then lower case; an
    empty result becomes null."""
    return _normalize(col)
