"""Which language a text is in, also where it changes within the text.

A word is a run of letters of one script.  The script leaves only the languages
that were seen to use it; each of those scores the word by its letter triples
(hashed, with the word's edges) as counted in labelled texts.  A Viterbi search
over the words then finds the labels with the best total score, where every change
of language costs ``SWITCH``.  So a foreign name stays part of its sentence, while
a quoted paragraph becomes a span of its own.

A text's language is the one with most letters in its spans.  Its score is the
mean probability over all letters, span by span, that they are in that language.

Texts without a letter, null ones included, are ``und`` with a score of 0 and no
spans.  Equally likely languages are taken in alphabetical order.  Copies count as
often as they occur.  Without any labelled text there is no language to tell, so
every text is ``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import read

#: Labelled texts that are learnt from, for each language (on average, drawn by hashed key).
LEARNT_TEXTS = 2_000
#: Languages that are learnt at most, those with most texts first.
LANGUAGES = 250
#: What a change of language costs, in the natural logarithm of probability.
SWITCH = 12.0
#: Share of a language's letters from which a script counts as used by it.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"

#: Code points of the scripts that tell languages apart; all other letters form a script of their own.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FFFF)],
}
OTHER = len(SCRIPTS) + 1

TRIPLES = 1 << 16
#: Characters that are searched at once, unless a single text has more.
BLOCK = 4_000_000

SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())])
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(SPAN))])
RESULT_SCHEMA = "struct<lang:string,score:double,spans:array<struct<start:int,length:int,lang:string>>>"


@dataclass
class Languages:
    """What was learnt: each language's scores of hashed letter triples, its scripts and its share of texts."""

    names: list[str]
    triples: np.ndarray  # languages x TRIPLES, logarithms
    scripts: np.ndarray  # scripts x languages, true where used
    prior: np.ndarray  # logarithms


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower case (0 if it is no letter) and the number of its script."""
    script = np.full(0x110000, OTHER, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x32000):
        letter = chr(code)
        if letter.isalpha() or (script[code] != OTHER and unicodedata.combining(letter)):
            small = letter.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    script[lower == 0] = 0
    return lower, script


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The hashed triple at every letter, and for each word its first letter, text, place in it and script."""
    lower, script = _letters()
    codes = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le"), np.uint32)
    small, scripts = lower[codes], script[codes]
    triple = small * np.uint32(0x9E3779B1)
    triple[1:] += small[:-1] * np.uint32(0x85EBCA6B)
    triple[:-1] += small[1:] * np.uint32(0xC2B2AE35)
    triple ^= triple >> np.uint32(15)
    at = np.flatnonzero(scripts)
    begins = scripts[at] != scripts[at - 1]
    places = at[begins]
    starts = np.concatenate([[1], 2 + np.cumsum([len(t) for t in texts]) + np.arange(len(texts))])[: len(texts)]
    text = np.searchsorted(starts, places, "right") - 1
    return triple[at] & np.uint32(TRIPLES - 1), np.flatnonzero(begins), text, places - starts[text], scripts[places]


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about BLOCK characters each."""
    first = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield first, at
            first, size = at, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, kind, key, n``: how often each triple (kind 0) and script (kind 1) occurs in the texts of each language."""
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            own = [text for text, of in zip(texts, langs) if of == lang]
            for first, end in _blocks(own):
                triples, starts, _, _, scripts = _words(own[first:end])
                lengths = np.diff(starts, append=len(triples))
                for kind, counts in enumerate((np.bincount(triples), np.bincount(scripts, lengths))):
                    keys = np.flatnonzero(counts)
                    columns = [[lang] * len(keys), np.full(len(keys), kind), keys, counts[keys].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *map(pa.array, columns[1:])], ["lang", "kind", "key", "n"])


def learn_languages(documents: DataFrame, key: str, text: str = "text", lang: str = "lang") -> Languages:
    """Learn from the rows of ``documents`` with a text and a language; ``key`` decides which of them are drawn."""
    known = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("key")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()}
    names = sorted(sizes)
    counts = np.zeros((len(names), TRIPLES))
    scripts = np.zeros((OTHER + 1, len(names)))
    if names:
        drawn = F.lit(False)
        for name in names:
            drawn = drawn | ((F.col("lang") == name) & (F.pmod("key", F.lit(1 << 30)) < (1 << 30) * LEARNT_TEXTS / sizes[name]))
        found = known.where(drawn).select("text", "lang").mapInArrow(_counted, "lang string, kind long, key long, n long")
        found = found.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas()
        of = found["lang"].map(names.index).to_numpy(int)
        keys, n, triple = found["key"].to_numpy(int), found["n"].to_numpy(float), found["kind"].to_numpy(int) == 0
        counts[of[triple], keys[triple]] = n[triple]
        scripts[keys[~triple], of[~triple]] = n[~triple]
    smoothed = counts + 0.5
    texts = np.array([sizes[name] for name in names], float)
    return Languages(
        names,
        np.log(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1),
        np.log(texts / texts.sum()),
    )


def best_labels(scores: np.ndarray, sizes: np.ndarray, prior: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """For every word (a row of ``scores``) its label; consecutive texts have ``sizes`` words.

    Consecutive words that prefer the same language, by more than two changes cost
    taken together, have that label whatever stands around them.  They cut the
    texts into short pieces, which are searched side by side, word by word, the
    longest ones first.
    """
    words, many = scores.shape
    opens = np.zeros(words, bool)
    opens[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    best = scores.argmax(1)
    ranked = np.partition(scores, many - 2, 1) if many > 1 else np.hstack([scores - np.inf, scores])
    runs = np.flatnonzero(opens | (np.diff(best, prepend=-1) != 0))
    preference = np.add.reduceat(ranked[:, -1] - ranked[:, -2], runs) if words else np.zeros(0)
    certain = np.repeat(preference >= 2 * switch + np.ptp(prior), np.diff(runs, append=words))
    cuts = certain | opens

    first = np.flatnonzero(cuts)
    sizes = np.diff(first, append=words)
    is_best = np.arange(many) == best[first][:, None]
    begin = np.where(certain[first][:, None], np.where(is_best, 0, -np.inf), prior + scores[first])
    # What the last word of a piece pays for the label of the next piece.
    leaving = np.where(np.append((certain & ~opens)[first][1:], False)[:, None], -switch * ~np.roll(is_best, -1, 0), 0)

    order = np.argsort(-sizes, kind="stable")
    first, sizes, totals, leaving = first[order], sizes[order], begin[order], leaving[order]
    steps = int(sizes[0]) if words else 0
    active = np.append(np.searchsorted(-sizes, -np.arange(steps), "left"), 0)  # pieces with more words than that
    leaders = np.zeros(words, np.int16)
    stays = np.ones(scores.shape, bool)
    label = np.zeros(len(sizes), np.int64)
    for step in range(1, steps + 1):
        going = active[step]
        label[going : len(totals)] = (totals[going:] + leaving[going : len(totals)]).argmax(1)
        totals = totals[:going]
        at = first[:going] + step
        leaders[at] = leader = totals.argmax(1)
        changed = totals[np.arange(going), leader][:, None] - switch
        stays[at] = totals >= changed
        totals = np.maximum(totals, changed) + scores[at]
    labels = np.zeros(words, np.int16)
    for step in range(steps - 1, -1, -1):
        at, now = first[: active[step]] + step, label[: active[step]]
        labels[at] = now
        label[: active[step]] = np.where(stays[at, now], now, leaders[at])
    return labels


def _identify(texts: list[str], languages: Languages, switch: float) -> pa.StructArray:
    many, names = len(languages.names), np.array([*languages.names, UNKNOWN], object)
    triples, starts, text, places, scripts = _words(texts)
    if not many or not len(starts):
        spans = pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], SPAN))
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), spans], fields=list(RESULT))
    scores = np.stack([np.add.reduceat(of[triples], starts) for of in languages.triples], 1)
    used = languages.scripts[scripts]
    scores = np.where(used, scores, -1e4)
    scores[~used.any(1)] = 0  # a script that no language uses says nothing
    lengths = np.diff(starts, append=len(triples)).astype(float)
    labels = best_labels(scores, np.bincount(text, minlength=len(texts)), languages.prior, switch)

    heads = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(labels, prepend=-1))
    of_text, label = text[heads], labels[heads]
    chance = np.add.reduceat(scores.astype(float), heads, 0) + languages.prior
    chance = np.exp(chance - chance.max(1, keepdims=True))
    chance /= chance.sum(1, keepdims=True)
    letters = np.add.reduceat(lengths, heads)
    by_label = np.bincount(of_text * many + label, letters, len(texts) * many).reshape(-1, many)
    winner, total = by_label.argmax(1), by_label.sum(1)
    score = np.bincount(of_text, letters * chance[np.arange(len(heads)), winner[of_text]], len(texts)) / np.maximum(total, 1)

    ends = places + lengths.astype(int)
    last = np.append(heads[1:], len(places)) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(places[heads], pa.int32()), pa.array(ends[last] - places[heads], pa.int32()), pa.array(names[label], pa.string())], fields=list(SPAN)
    )
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of_text, minlength=len(texts)))])
    columns = [pa.array(names[np.where(total > 0, winner, many)], pa.string()), pa.array(np.minimum(score, 1.0))]
    return pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], fields=list(RESULT))


def language_of(text: Column, languages: Languages, switch: float = SWITCH) -> Column:
    """A struct of the text's ``lang``, its ``score`` and its ``spans`` (start and length in characters, language)."""

    @F.arrow_udf(RESULT_SCHEMA)
    def identified(texts: pa.Array) -> pa.Array:
        values = [value or "" for value in texts.to_pylist()]
        return pa.concat_arrays([_identify(values[first:end], languages, switch) for first, end in _blocks(values)])

    return identified(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a data folder, learnt from the two thirds that are not held out."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages = learn_languages(documents.where(~held_out), "doc_id")
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
