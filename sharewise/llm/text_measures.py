"""Per-text counts for quality rules, computed over Arrow batches.

Words are runs of anything but ASCII white space.  A null text counts as an
empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_upper_words long, n_top_word long, n_ends long, n_insults long, n_insult_kinds long"
)


def repeated_words(ids: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Number of words in ``window``-word runs that occur twice or more in ``ids``.

    Runs are ranked by doubling: equal ranks of two halves make equal runs.
    """
    starts = len(ids) - window + 1
    if starts < 2:
        return 0
    ranks, width = ids.astype(np.int64), 1
    while width < window:
        step = min(width, window - width)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        values, ranks = np.unique(pairs, return_inverse=True)
        width += step
        if len(values) == len(ranks):
            return 0
    repeated = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:starts] += repeated
    edges[window : window + starts] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None, insults: frozenset[bytes]) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    counts = np.bincount(ids) if words else np.zeros(1, np.int64)
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    upper = ends = 0
    found = []
    for word, n in zip(number, counts.tolist()):
        if len(word) > 1 and word.isupper():
            upper += n
        if word[-1] in b".!?":
            ends += n
        if word.lower().strip(PUNCTUATION.encode()) in insults:
            found.append(n)
    return (
        len(words),
        len(text) - blanks,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        upper,
        int(counts.max()),
        ends,
        sum(found),
        len(found),
    )


def measures(insults: Sequence[str]):
    """A column function from a text to its ``MEASURES``."""
    known = frozenset(term.encode() for term in insults)
    names = [part.split()[0] for part in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def of_text(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text, known) for text in texts], columns=names, dtype=np.int64)

    return of_text
