"""A training corpus from raw documents, stage by stage.

Low-quality documents go, then the lines that sources repeat, near duplicates
and documents that hold benchmark text; the rest is encoded as piece ids.  Every
stage works on all that the one before it kept.

Documents without a text, or with an empty one, go in the first stage, as do all that
are too short.  Repeated rows with one id are one document and stay or go together.
Other columns pass through unchanged, but a column ``piece_ids`` is replaced by the
last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.decontamination import drop_contaminated
from sharewise.llm.near_duplicates import drop_near_duplicates
from sharewise.llm.quality_rules import INSULTS, keep_good, learn_insults
from sharewise.llm.sentence_pieces import encode_pieces, load_pieces, model_path
from sharewise.llm.site_lines import drop_site_lines
from sharewise.llm.tables import read, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    insults = {*INSULTS, *learn_insults(docs, read(spark, sf_dir, "labels"))}
    return keep_good(docs, sorted(insults))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines their sources repeat; ``n_chars`` follows the text."""
    cleaned = drop_site_lines(docs, counted=None)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``piece_ids``."""
    return encode_pieces(docs, load_pieces(model_path()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("sentence pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
