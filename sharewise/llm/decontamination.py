"""Finding passages of evaluation sets in training documents.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window (a
shorter item is one window as a whole).  A run of 2b - 1 words always holds a
whole block of b words that starts at a multiple of b, so documents are cut
into such blocks only, a fifth of their words' number, while the benchmark
lists the blocks at every offset of its windows.  A hash join of the two leaves
a few candidates per document, which are then compared word by word with the
document's own text.  Only texts with candidates are moved for that.

Only built-in Spark expressions are used.  A null text has no words.  Items
without words match nothing; an item without an id still marks words but counts
as no item; repeated items count once.  Documents with equal texts get equal
results, row by row, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import ascii_lower, read, saved, split_by_key

WINDOW = 10
#: Benchmark blocks are broadcast up to this many (about 100 MB); beyond, both sides are shuffled.
BROADCAST_BLOCKS = 500_000

#: Words are digits, ASCII letters and everything outside ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_WORD), "")


def _phrase(words: Column, start: Column, length: Column | int) -> Column:
    """``length`` words from ``start`` on, A-Z in lower case."""
    joined = F.array_join(F.slice(words, start, length), " ")
    return F.when(F.lower(joined) == joined, joined).otherwise(ascii_lower(joined))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas in ``use`` refer to it."""
    return F.transform(F.array(value), use)[0]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window: its phrase, length, block size and the items that have it."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    runs = words.where(F.size("words") > 0).select(
        "item",
        F.least(F.size("words"), F.lit(window)).alias("length"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1))),
                lambda i: _phrase(F.col("words"), i, window),
            )
        ).alias("phrase"),
    )
    return runs.groupBy("phrase", "length").agg(F.collect_set("item").alias("items")).withColumn(
        "block", F.floor((F.col("length") + 1) / 2).cast("int")
    )


def _window_blocks(windows: DataFrame) -> DataFrame:
    """Per distinct block of words, the windows that hold it and how far from their start."""
    words = F.split("phrase", " ")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("length") - F.col("block")),
        lambda i: F.struct(i.alias("offset"), F.xxhash64(_phrase(words, i + 1, F.col("block"))).alias("hash")),
    )
    found = windows.select("*", F.inline(blocks))
    return found.groupBy("hash", "block").agg(F.collect_list(F.struct("offset", "length", "phrase", "items")).alias("windows"))


def _candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text (by hash), the windows of which a block occurs in it."""
    blocks = saved(_window_blocks(windows), "benchmark-blocks")
    sizes = sorted(row[0] for row in windows.select("block").distinct().collect())

    def cut(words: Column, size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1), F.lit(size)))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("start"), F.lit(size).alias("block"), F.xxhash64(_phrase(words, i, size)).alias("hash")),
        )

    none = F.array().cast("array<struct<start:int,block:int,hash:bigint>>")
    cuts = _once(_words(F.col("text")), lambda words: F.concat(none, *(cut(words, size) for size in sizes)))
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return (
        documents.select(F.xxhash64("text").alias("text_key"), F.inline(cuts))
        .join(blocks, ["hash", "block"])
        .select("text_key", "start", F.inline("windows"))
        .select("text_key", (F.col("start") - F.col("offset")).alias("start"), "length", "phrase", "items")
        .where(F.col("start") > 0)
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "length", "phrase", "items")).alias("candidates"))
    )


def _covered(runs: Column) -> Column:
    """Number of words in the union of ``runs``."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def add(done, run):
        end = run["start"] + run["length"]
        return F.struct(
            (done["covered"] + F.greatest(F.lit(0), end - F.greatest(run["start"], done["end"]))).alias("covered"),
            F.greatest(end, done["end"]).alias("end"),
        )

    return F.aggregate(F.array_sort(runs), start, add, lambda done: done["covered"])


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with ``contamination``: words, words hit, the runs hit and the items found."""
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    hits = saved(_candidates(documents, windows), "benchmark-hits")
    none_type = hits.schema["candidates"].dataType
    none = F.array().cast(none_type)

    def confirmed(words):
        return F.filter(
            F.coalesce("_candidates", none),
            lambda c: _phrase(words, c["start"], c["length"]) == c["phrase"],
        )

    found = _once(_words(F.col("_row.text")), lambda w: F.struct(F.size(w).alias("n_words"), confirmed(w).alias("runs")))
    rows = documents.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("text_key"))
    near, others = split_by_key(rows, hits, "text_key")
    # The same few phrases fill the candidates: a file of 10 MB can hold gigabytes, too much to broadcast.
    candidates = hits.withColumnRenamed("candidates", "_candidates").hint("merge")
    joined = near.join(candidates, "text_key", "left").select("_row", "_candidates")
    joined = joined.unionAll(others.select("_row", F.lit(None).cast(none_type).alias("_candidates")))
    result = joined.select("_row", found.alias("_found")).select(
        "_row",
        F.struct(
            F.col("_found.n_words").cast("long").alias("n_words"),
            _covered(F.col("_found.runs")).cast("long").alias("n_hit"),
            F.transform("_found.runs", lambda r: F.struct(r["start"], r["length"])).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("_found.runs", lambda r: r["items"])))).alias("items"),
        ).alias("contamination"),
    )
    kept = [F.col("_row").getField(c).alias(c) for c in documents.columns if c.lower() != "contamination"]
    return result.select(*kept, "contamination")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns."""
    found = find_benchmark_text(documents.withColumn("_all", F.struct("*")), benchmark, window)
    return found.where(F.col("contamination.n_hit") == 0).select("_all.*")


def cut_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with the words of benchmark windows cut out of their texts."""
    found = find_benchmark_text(documents, benchmark, window)
    words = _words(F.col("text"))
    gaps = F.split("text", ANY_WORD)

    def rest(parts):
        pieces = F.transform(
            F.sequence(F.lit(1), F.size(parts["words"])),
            lambda i: F.when(
                F.exists("contamination.runs", lambda r: (i >= r["start"]) & (i < r["start"] + r["length"])), F.lit("")
            ).otherwise(F.concat(F.element_at(parts["words"], i), F.element_at(parts["gaps"], i + 1))),
        )
        return F.concat(parts["gaps"][0], F.array_join(pieces, ""))

    cut = _once(F.struct(words.alias("words"), gaps.alias("gaps")), rest)
    return found.withColumn("text", F.when(F.col("contamination.n_hit") > 0, cut).otherwise(F.col("text")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a data folder, how much of the benchmark it repeats."""
    found = find_benchmark_text(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    c = "contamination."
    return found.select(
        "doc_id",
        c + "n_words",
        c + "n_hit",
        F.size(c + "items").cast("long").alias("n_items"),
        F.sha2(F.array_join(c + "items", ","), 256).alias("items_sha256"),
        (F.col(c + "n_hit") > 0).alias("contaminated"),
    )
