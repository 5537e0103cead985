"""Grouping words that are one letter apart: misspellings, plurals, lost accents.

Comparing all words with each other is out of the question, and so is listing
everything one edit away from a word over a full alphabet.  So letters are first
hashed to a few ``SYMBOLS``.  The one-edit neighbourhood of a reduced word is
small: it is generated in full and joined to the reduced vocabulary, and the
pairs found are verified on the words themselves.  Words one edit apart are at
most one edit apart once reduced, so no pair is lost.

Each pair is generated from one side only: a replaced symbol from the word whose
symbol is lower, a lost letter from the longer word.

A word's *form* is its most frequent neighbour, if that is at least ``RATIO``
times as frequent; following forms to the last one leads to the group's *root*.

Words are compared by code point.  Only A-Z are lower-cased.  Null texts have no
words, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharewise.llm.tables import ascii_lower, saved

SYMBOLS = 8
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2
#: A vocabulary is a small table, but each of its words gives dozens of keys.
WORDS_PER_TASK = 20_000

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))


def letter_runs(documents: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., word``: a row for each run of Latin letters that is long enough, lower-cased."""
    runs = F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % least_length), F.lit(0))
    run = F.col("_run")
    # Most runs have no capitals, and lower() finds that out faster than a translation.
    lowered = F.when(F.lower(run) == run, run).otherwise(ascii_lower(run))
    return documents.select(*keep, F.explode(runs).alias("_run")).select(*keep, lowered.alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words long and frequent enough, from a table with one ``word`` a row."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _reduced(word: Column) -> Column:
    """``word`` with every letter hashed to one of the first SYMBOLS digits."""
    digits = "".join(str(ord(letter) * 7 // 3 % SYMBOLS) for letter in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, digits), f"[^0-{SYMBOLS - 1}]", "0")


def _neighbourhood(reduced: Column) -> Column:
    """``reduced``, with each symbol replaced by every higher one, and with each one deleted."""
    digits = F.array(*[F.lit(str(digit)) for digit in range(SYMBOLS)])

    def edits(at: Column) -> Column:
        before, after = F.substring(reduced, F.lit(1), at), F.substring(reduced, at + 2, F.length(reduced))
        higher = F.slice(digits, F.substring(reduced, at + 1, F.lit(1)).cast("int") + 2, SYMBOLS)
        return F.concat(F.transform(higher, lambda digit: F.concat(before, digit, after)), F.array(F.concat(before, after)))

    places = F.sequence(F.lit(0), F.length(reduced) - 1)
    return F.array_distinct(F.concat(F.array(reduced), F.flatten(F.transform(places, edits))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words`` that one inserted, deleted or replaced letter tells apart, both ways."""
    tasks = 1 + words.count() // WORDS_PER_TASK
    reduced = words.repartition(tasks, "word").select("word", "n", _reduced(F.col("word")).alias("reduced"))
    keys = F.transform(_neighbourhood(F.col("reduced")), lambda variant: F.xxhash64(variant))
    found = reduced.select("word", "n", F.posexplode(keys).alias("at", "key")).join(
        reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("reduced").alias("key")), "key"
    )
    # Words that are equal once reduced (the first key) find each other; one of both is enough.
    once = (F.col("at") > 0) | (F.col("word") < F.col("near"))
    pairs = found.where(once & (F.levenshtein("word", "near", 1) == 1))
    sides = [F.struct(F.col(a).alias("word"), F.col(f"{m}n").alias("n"), F.col(b).alias("near"), F.col(f"{k}n").alias("near_n"))
             for a, m, b, k in (("word", "", "near", "near_"), ("near", "near_", "word", ""))]
    return pairs.select(F.inline(F.array(*sides)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word that has a form; each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not roots.where("moved").take(1):
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once)."""
    words = saved(words.select("word", "n"), "vocabulary")
    # The most frequent neighbour; of equally frequent ones the first in code-point order.
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    best = saved(
        best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "word-forms",
    )
    roots = _roots(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )


def text_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants of all words in ``documents``."""
    return spelling_variants(vocabulary(letter_runs(documents, text)))
