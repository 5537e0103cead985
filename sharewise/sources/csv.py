"""Headerless feature CSV in, report CSV out.

``read_feature_csv`` reads delivered CSV of any width: the number of features
is the field count of the first line minus two (commas inside quotes do not
count), and columns are named ``Id, Feature_A, ..., N`` by position and typed
from that schema, never inferred.  Leading blanks after each comma are
dropped, trailing blanks kept; bad measures, short and long rows are read
permissively (nulls fill in, extra fields are dropped).

``write_report_csv`` writes a report with a header, keeping leading and
trailing blanks and telling a null value (empty, unquoted) from an empty
string (``""``).  It refuses an existing path unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sharewise.functions.fields import feature_names, field_count
from sharewise.operators.checkpoints import materialize

REPORT_SCHEMA = "Feature_Name string, Feature_Value string, Total bigint, Percentage double"

# Options shared by writing and reading reports back: RFC 4180 quoting (a
# quote inside a value is doubled), blanks kept, UTF-8.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def feature_schema(n_features: int) -> StructType:
    """``Id string, Feature_A string, ..., N int`` for ``n_features`` features."""
    fields = [StructField("Id", StringType(), True)]
    fields += [StructField(name, StringType(), True) for name in feature_names(n_features)]
    fields.append(StructField("N", IntegerType(), True))
    return StructType(fields)


def csv_width(spark: SparkSession, path: str) -> int:
    """Number of features of a headerless CSV file, from its first line."""
    first = spark.read.text(path).select(field_count(F.col("value")).alias("n")).head(1)
    if not first:
        raise ValueError(f"no lines in {path}")
    n_features = first[0]["n"] - 2
    feature_names(n_features)
    return n_features


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed feature rows of a headerless CSV file whose width is read from line 1."""
    schema = feature_schema(csv_width(spark, path))
    return spark.read.csv(path, schema=schema, ignoreLeadingWhiteSpace=True, header=False)


def write_report_csv(
    df: DataFrame,
    path: str,
    *,
    order: Sequence[Column | str] = (),
    single_file: bool = True,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as CSV with a header.

    ``single_file`` gathers the rows into one task only at the write, so the
    plan above it stays parallel.  Rows in ``order`` are sorted and saved in
    parts before that, so the one task copies them part by part and holds none.
    ``partition_by`` writes one folder per key with one file each.
    """
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
    elif single_file and order:
        out = materialize(out.orderBy(*order)).coalesce(1)
    elif single_file:
        out = out.repartition(1)
    if order and (partition_by or not single_file):
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode(mode).options(**REPORT_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema.

    Only an unquoted empty field is null; a quoted ``""`` is the empty string.
    The reader's null marker is set to a character that never appears so the
    two stay apart.
    """
    return (
        spark.read.options(**REPORT_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )


def preview(df: DataFrame, order: Sequence[Column], n: int = 100, position: str = "Position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans a top-n per partition, so only ``n`` rows
    per partition ever move.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
