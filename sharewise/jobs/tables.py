"""Reading the named input tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sharewise.functions.fields import MAX_FEATURES, feature_names
from sharewise.operators.rules import rules_from_table

DELIVERY_NOTES = "delivery_notes"
FEATURE_CHANGES = "feature_changes"
FEATURE_TABLE = "feature_table"
INPUT_LINES = "input_lines"
SHARE_TOTALS = "share_totals"
TOTAL_RULES = "total_rules"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_rules(spark: SparkSession, data_dir: str, features: Sequence[str] | None = None) -> dict[str, str]:
    """The rules table as a mapping; with ``features``, only their rules."""
    return rules_from_table(read_table(spark, data_dir, TOTAL_RULES), features=features)


def delivered_rules(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The rules of every feature a delivered file can have."""
    return read_rules(spark, data_dir, feature_names(MAX_FEATURES))


def typed_features(df: DataFrame) -> list[str]:
    """Feature columns of the typed rows: every column between Id and N."""
    return [c for c in df.columns if c not in ("Id", "N")]
