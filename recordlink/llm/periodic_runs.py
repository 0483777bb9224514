"""Repeated passages inside a text: runs of words that follow one another with a period.

A run is a stretch in which every word equals the one a period earlier. It has
at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words, its period is the
smallest one, and the words beside it do not continue it. Crawled pages hold
such runs where a generator got stuck or a template was printed many times.

1. A run of period ``q`` matches itself, ``q`` words on, over a minimum length.
   Sequences of that many words (k-grams) are therefore indexed by their hash,
   with a longer k for longer periods.
2. Two occurrences of a k-gram in the same text are a seed on the diagonal of
   their distance. With these lengths, the period of a run is the distance to
   the next occurrence or the one after it, so a text of one endless phrase has
   no more seeds than words.
3. Seeds are extended both ways, word by word, to the whole stretch. A table of
   how far each distance is covered skips seeds inside a stretch already found.

A text is one task's work, which grows as n log n with its n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def period_classes(words: int) -> Iterator[tuple[int, int, int, int]]:
    """Smallest and largest period of each class, its k-gram length, and how many next occurrences to look at."""
    low = LEAST_WORDS // LEAST_PERIODS
    yield 1, low, LEAST_WORDS - low, 1
    low += 1
    while LEAST_PERIODS * low <= words:
        high = (3 * low - 1) // 2
        yield low, high, (LEAST_PERIODS - 1) * low, 2
        low = high + 1


class Grams:
    """Hashes of all sequences of a given length, from hashes of half the length."""

    def __init__(self, codes: np.ndarray):
        self.blocks = [codes.astype(np.uint64)]

    def of(self, length: int) -> np.ndarray:
        """One hash per start; equal sequences have equal hashes."""
        level = length.bit_length() - 1
        while len(self.blocks) <= level:
            half = 1 << (len(self.blocks) - 1)
            self.blocks.append(_pairs(self.blocks[-1], half, len(self.blocks[-1]) - half))
        rest = length - (1 << level)
        return _pairs(self.blocks[level], rest, len(self.blocks[level]) - rest) if rest else self.blocks[level]


def _pairs(hashes: np.ndarray, apart: int, count: int) -> np.ndarray:
    mixed = (hashes[:count] ^ (hashes[:count] >> _HALF)) * _MULTIPLIER + hashes[apart:apart + count]
    mixed = (mixed ^ (mixed >> _HALF)) * _MULTIPLIER
    return mixed ^ (mixed >> _HALF)


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries are equal, comparing ever larger parts."""
    done, step, size = 0, 64, min(len(a), len(b))
    while done < size:
        differ = a[done:done + step][:size - done] != b[done:done + step][:size - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def seeds(grams: np.ndarray, low: int, high: int, nexts: int) -> list[tuple[int, np.ndarray]]:
    """Per distance from ``low`` to ``high``, the starts of sequences that occur again so many words on."""
    order = np.argsort(grams, kind="stable")
    sorted_grams = grams[order]
    starts, lags = [], []
    for n in range(1, nexts + 1):
        same = np.flatnonzero(sorted_grams[n:] == sorted_grams[:-n])
        lag = order[same + n] - order[same]
        fits = (lag >= low) & (lag <= high)
        starts.append(order[same][fits])
        lags.append(lag[fits])
    start, lag = np.concatenate(starts), np.concatenate(lags)
    if not len(start):
        return []
    by_lag = np.lexsort((start, lag))
    start, lag = start[by_lag], lag[by_lag]
    values, first = np.unique(lag, return_index=True)
    return [(int(value), part) for value, part in zip(values, np.split(start, first[1:]))]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    grams, found = Grams(codes), {}
    shortest = np.sort(grams.of(LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS))
    if not (shortest[1:] == shortest[:-1]).any():  # most texts repeat nothing
        return []
    for low, high, length, nexts in period_classes(len(words)):
        if length >= len(words):
            break
        covered: dict[int, int] = {}
        hashes = grams.of(length)
        for lag, starts in seeds(hashes, low, high, nexts):
            at = 0
            while at < len(starts):
                seed = int(starts[at])
                if seed >= covered.get(lag, 0):
                    first = seed - _equal_ahead(codes[:seed][::-1], codes[:seed + lag][::-1])
                    covered[lag] = seed + _equal_ahead(codes[seed:], codes[seed + lag:])
                    size = covered[lag] + lag - first
                    if size >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                        found[first, size] = min(lag, found.get((first, size), lag))
                at = max(at + 1, int(np.searchsorted(starts, covered[lag])))
    return sorted((start, size, period) for (start, size), period in found.items())


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words outside all runs, and the first period of each run unless another run repeats it."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if found else words


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document, and its text without their repeats.

    ``docs`` needs ``doc_id`` and ``text``. Words are what ASCII white space
    separates, numbered from 0, and their case counts. Returns one row per input
    row: ``doc_id``; ``runs``, an array of ``start``, ``length`` and ``period`` in
    words, by start and period; and ``collapsed``, the whole text with single
    spaces between words and only the first period of each run. A NULL or empty
    text has no runs and collapses to an empty one. An empty table stays empty,
    and rows that share an id are judged one by one.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            found = find_runs(words)
            kept = b" ".join(without_repeats(words, found)).decode("utf-8", "surrogatepass")
            rows.append((*(map(list, zip(*found)) if found else ([], [], [])), kept))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    return docs.select("doc_id", search(F.col("text").cast("string")).alias("found")).select(
        "doc_id", F.arrays_zip(*[F.col(f"found.{name}").alias(name) for name in ("start", "length", "period")])
        .alias("runs"), "found.collapsed")
