"""Hashed words and word shingles of whole texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_REMEMBERED = 400_000


class _WordHashes(dict):
    """64-bit hash of each word met, computed once; a missing word adds itself."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order.

    Words are the runs between ASCII white space with A-Z in lower case; other
    letters stay as they are. A null text has no words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(_HASHES) > _MAX_REMEMBERED:
        _HASHES.clear()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingles(text: str | None, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of each run of ``size`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = words[:n].copy()
    for i in range(1, size):
        mixed *= _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += words[i:i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += np.uint64(size)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted distinct arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
