"""Word shingles of texts as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
#: Signature values; each has 16 bits.
VALUES = 64

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered up to a million of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``.

    A-Z count as lower case and words end at ASCII white space.  A text of fewer
    words is one shingle as a whole; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for k in range(size):
        mixed += values[k : k + runs] * _PLACES[k]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _PLACES[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``VALUES`` orders of all shingles, 16 bits of the set's first one."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint16)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` % of their union."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)
