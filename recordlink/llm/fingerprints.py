"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by the square root of its count. For
every sample, each word draws two gamma variables and a uniform one that depend
on nothing but the word, and the weight decides which word, at which level,
wins. Two texts share a sample with a probability equal to the generalised
Jaccard similarity of their weights (sum of minima over sum of maxima), so the
share of equal samples estimates it.

The draws are computed from the word's 64-bit hash and the sample's number, so
different words stay different in texts of any length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .words import word_hashes

SAMPLES = 64
#: Words at a time, few enough for their draws to stay in the processor's cache.
_CHUNK = 256
#: In hexadecimal digits.
_WIDTH = 4
#: Odd factors of the lower and the upper half of a word's hash, for five numbers per sample.
_FACTORS = np.random.default_rng(71).integers(0, 2 ** 31, (5, 2, SAMPLES, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def _uniform(low: np.ndarray, high: np.ndarray, number: int) -> np.ndarray:
    """A number above 0 and up to 1 per sample and word. The hashes are random, so products mix them enough."""
    bits = low * _FACTORS[number, 0]
    bits += high * _FACTORS[number, 1]
    bits >>= np.uint32(8)
    bits += np.uint32(1)
    found = bits.view(np.int32).astype(np.float32)
    found *= np.float32(2 ** -24)
    return found


def _gamma(low: np.ndarray, high: np.ndarray, number: int) -> np.ndarray:
    """A gamma variable of shape 2 per sample and word."""
    found = _uniform(low, high, number)
    found *= _uniform(low, high, number + 1)
    np.log(found, out=found)
    return np.maximum(np.negative(found, out=found), np.float32(1e-9), out=found)


def winners(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sample, the word hash with the smallest score and its level."""
    at = np.arange(SAMPLES)
    score = np.full(SAMPLES, np.inf, np.float32)
    word = np.zeros(SAMPLES, np.uint64)
    level = np.zeros(SAMPLES, np.float32)
    heavy = weights > 1
    for group, logs in ((words[~heavy], None), (words[heavy], np.log(weights[heavy]).astype(np.float32))):
        for start in range(0, len(group), _CHUNK):
            part = group[start:start + _CHUNK]
            halves = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
            rate, scores, from_one = _gamma(*halves, 0), _gamma(*halves, 2), _uniform(*halves, 4)
            np.log(scores, out=scores)
            if logs is not None:  # a word of weight 1 is always at level 0
                levels = np.floor(logs[start:start + _CHUNK] / rate + (1 - from_one))
                from_one += levels
            from_one *= rate
            scores -= from_one
            first = scores.argmin(axis=1)
            least = scores[at, first]
            better = least < score
            score = np.where(better, least, score)
            word = np.where(better, part[first], word)
            level = np.where(better, 0 if logs is None else levels[at, first], level)
    return word, level.astype(np.int64)


def fingerprint_text(text: str | None) -> str:
    """``SAMPLES`` groups of four hexadecimal digits; all zero for a text without words."""
    hashes = word_hashes(text)
    if not len(hashes):
        return "0" * SAMPLES * _WIDTH
    words, counts = np.unique(hashes, return_counts=True)
    word, level = winners(words, np.sqrt(counts))
    mixed = (word ^ (word >> np.uint64(32))) + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)
    return np.maximum(mixed, 1).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text. A NULL or empty text has the fingerprint of no words."""
    return texts.map(fingerprint_text)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprints, 0 to 1; NULL where either is NULL."""
    known = (a.notna() & b.notna()).to_numpy()
    samples = [np.frombuffer(bytes.fromhex("".join(x[known])), np.uint16).reshape(-1, SAMPLES) for x in (a, b)]
    result = np.full(len(a), np.nan)
    result[known] = (samples[0] == samples[1]).mean(axis=1)
    return pd.Series(result).where(known, None)
