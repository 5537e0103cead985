import pytest
from pyspark.sql import functions as F

# Texts made up for the tests: gaps, ties, copies and a very long one.
LONG = " ".join(f"word{i % 997} of{i % 31}" for i in range(20_000))
PASSAGE = "the quick brown fox jumps over the lazy dog while seven grey geese watch from the old stone bridge"
TEXTS = [
    (1, PASSAGE + ". And then some more words follow it here, none of which matter. " + "Plain talk goes on. " * 3, "a"),
    (2, PASSAGE.upper() + ". And then some more words follow it here, none of which matter. " + "Plain talk goes on. " * 3, "a"),
    (3, None, "a"),
    (4, "", None),
    (5, "one", "b"),
    (5, "one", "b"),
    (6, "Éa été ÉTÉ\tnaïve\n\n  two  blanks \n", "b"),
    (7, LONG, "b"),
    (8, LONG + " end", "a"),
    (None, "a row without an id, but with some words", None),
    (9, "one two three four", ""),
    (10, "ONE two three  four", ""),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd documents, with columns whose names the operators might use themselves."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    extra = {name: F.lit(name) for name in ("row", "line", "node", "words", "count", "site", "hash", "m")}
    return rows.withColumns(extra)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
