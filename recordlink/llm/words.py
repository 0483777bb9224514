"""Words, word hashes and shingle sets of whole texts, for use inside tasks.

A word is a run of bytes without ASCII white space; ``A`` to ``Z`` count as
``a`` to ``z``. Every function takes a whole text, however long.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


class WordHashes(dict):
    """64-bit hash of each word seen lately; starts afresh at ``limit`` words, so memory is bounded."""

    limit = 150_000
    longest = 64

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


_HASHES = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order; none for NULL."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, repeats kept; a shorter text is a single run."""
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - width + 1)
    mixed = np.full(count, width, np.uint64)
    for i in range(min(width, len(hashes))):
        mixed = (mixed ^ (mixed >> _HALF)) * _MULTIPLIER + hashes[i:i + count]
    mixed = (mixed ^ (mixed >> _HALF)) * _MULTIPLIER
    return mixed ^ (mixed >> _HALF)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words."""
    return np.unique(runs(word_hashes(text), width))
