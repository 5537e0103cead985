"""Ids of texts whose encoding goes word by word, each distinct word being encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

#: Bytes of words that a task remembers before it starts afresh, and what a word takes beside its characters and ids.
REMEMBERED = 100_000_000
WORD = 170


class Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``fresh`` lists those that are new."""

    def __init__(self) -> None:
        self.fresh: list[str | bytes] = []

    def __missing__(self, word: str | bytes) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number


class WordIds:
    """``encode`` gives the ids of each of a list of words (text or bytes)."""

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]]) -> None:
        self.encode = encode
        self.number = Numbers()
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.used = 0
        self.characters = 0

    @staticmethod
    def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
        """``values`` written from ``at`` on, in a longer array if there is no room."""
        end = at + len(values)
        if end > len(array):
            array = np.concatenate([array[:at], np.zeros(2 * end - at, array.dtype)])
        array[at:end] = values
        return array

    def _learn(self, words: list) -> None:
        """Encode the words that were numbered last."""
        known = len(self.number) - len(words)
        found = self.encode(words)
        length = np.fromiter(map(len, found), np.int64, len(found))
        self.first = self._put(self.first, known, self.used + np.cumsum(length) - length)
        self.length = self._put(self.length, known, length)
        self.ids = self._put(self.ids, self.used, np.fromiter(chain.from_iterable(found), np.int32))
        self.used += int(length.sum())
        self.characters += sum(map(len, words))

    def of_texts(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of words, in one array; and the number of ids of each."""
        if WORD * len(self.number) + self.characters + self.ids.nbytes > REMEMBERED:
            self.__init__(self.encode)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.number.fresh:
            self._learn(self.number.fresh)
            self.number.fresh = []
        length = self.length[at]
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(self.first[at] - (ends - length), length) + np.arange(int(length.sum()))]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(edges)
