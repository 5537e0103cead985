"""Splitting delivered CSV lines into fields with built-in expressions.

A delivered line is ``Id, value, value, ..., N``: fields separated by a comma
(and, by convention, one blank), no header.  A field holding a comma is wrapped
in double quotes.  Parsing rules:

* split on commas outside double quotes;
* drop leading blanks (spaces), keep trailing blanks;
* double quotes are removed wherever they stand (a doubled quote inside quotes
  stands for one quote); one that is never closed quotes the rest of the line;
* an empty field is null.

Everything stays in the JVM: a split or a regular-expression extraction and a
``transform`` over the resulting array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it, read from left to right: quoted runs (the last
# may lack its closing quote) and anything else but commas.
FIELD = r',((?:"[^"]*+"?+|[^,"]++)*+)'

MAX_FEATURES = 26


def _quoted_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def raw_fields(line: Column) -> Column:
    """The line's fields before cleaning; an empty line gives one empty field.

    Lines without a double quote (nearly all) split on a plain comma; only
    quoted lines pay for the quote-aware regular expression.
    """
    return F.when(line.contains('"'), _quoted_fields(line)).otherwise(F.split(line, ",", -1))


def _unquote(field: Column) -> Column:
    return F.when(F.rtrim(field) == '""', F.lit("")).otherwise(F.regexp_replace(field, '"("?)', "$1"))


def split_fields(line: Column) -> Column:
    """array<string> of cleaned fields (null for empty ones)."""
    plain = F.transform(F.split(line, ",", -1), lambda f: F.nullif(F.ltrim(f), F.lit("")))
    quoted = F.transform(_quoted_fields(line), lambda f: F.nullif(_unquote(F.ltrim(f)), F.lit("")))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def field_count(line: Column) -> Column:
    """Number of fields, counting only commas outside double quotes."""
    return F.size(raw_fields(line)).cast("int")


def parse_int(field: Column) -> Column:
    """The field as an int; null unless it is an integer within int range."""
    return F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast("int"))


def feature_name(position: Column) -> Column:
    """``Feature_A`` for position 0, ``Feature_B`` for 1, ..."""
    return F.concat(F.lit("Feature_"), F.char(position + F.lit(65)))


def feature_names(n: int) -> list[str]:
    if not 1 <= n <= MAX_FEATURES:
        raise ValueError(f"a table has 1 to {MAX_FEATURES} features, not {n}")
    return [f"Feature_{chr(65 + i)}" for i in range(n)]
