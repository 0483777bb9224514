"""Scanning texts for secrets: known forms, and strings that a tokenizer finds costly.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. A token-efficiency test adds what they miss: a byte-pair
vocabulary covers words with few tokens, but needs many for random characters.
A string with fewer than ``RANDOM_RATIO`` characters per token counts as random,
unless it is a digest of a usual length or a UUID. Short strings, and those made
of letters or of what may be words and numbers, have to stay below
``STRICT_RATIO``, which ordinary long words do not. A path or an assignment that
is not random as a whole is judged by its parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANDOM_RATIO = 2.0
STRICT_RATIO = 1.75
#: Strings from so many characters on are judged by the first ratio.
LONG = 20
#: Fewer letters than these tell nothing about words.
JUDGED_LETTERS = 12
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_PART = re.compile(r"[^/=]{16,}")
#: MD5, SHA-1, SHA-256 and SHA-512 digests, and UUIDs.
_KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{128}"
                    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
#: Words and numbers joined by separators or by capitals. Possessive, since it would otherwise try every way to cut a
#: long run of letters or digits.
_IDENTIFIER = re.compile(
    r"[-_/+=]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[A-Z]{2,}(?=[A-Z][a-z])|[0-9]++(?![A-Za-z]))[-_/+=]*+)++")


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """An encoding from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each match of the three patterns."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def is_random(word: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string needs many tokens for its length."""
    if _KNOWN.fullmatch(word):
        return False
    if re.search("[0-9]", word) and re.search("[A-Za-z]", word) and not _IDENTIFIER.fullmatch(word):
        ratio = RANDOM_RATIO if len(word) >= LONG else STRICT_RATIO
        return len(word) < ratio * len(vocabulary.encode_ordinary(word))
    # Capitals alone cost more tokens than the same words in lower case.
    runs = [run.lower() if run.isupper() else run for run in re.findall("[A-Za-z]+", word)]
    letters = sum(map(len, runs))
    return letters >= JUDGED_LETTERS and letters < STRICT_RATIO * sum(len(vocabulary.encode_ordinary(r)) for r in runs)


def random_strings(text: str, known: list[tuple[int, int, str]], vocabulary: tiktoken.Encoding) \
        -> list[tuple[int, int, str]]:
    """Strings outside ``known`` that need many tokens for their length."""
    found = []
    taken = [([s for s, _, k in known if k == kind], [e for _, e, k in known if k == kind]) for kind in KINDS]

    def judged(start: int, end: int) -> bool:
        # Matches of one kind do not overlap, so of each kind only the last one that starts before the end counts.
        if any((at := bisect_left(starts, end)) and ends[at - 1] > start for starts, ends in taken) \
                or not is_random(text[start:end], vocabulary):
            return False
        found.append((start, end, "random"))
        return True

    for match in _CANDIDATE.finditer(text):
        if not judged(*match.span()) and ("/" in match[0] or "=" in match[0]):
            for part in _PART.finditer(text, *match.span()):
                judged(*part.span())
    return found


def written(spans: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each secret replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = end
    return "".join(parts) + text[at:]


def secrets_in(text: Column, vocabulary_file: str | None = None) -> Column:
    """Struct column with what is found in whole texts.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of the patterns,
    ``base_sha256`` is the digest of their spans, ``spans`` lists all spans and
    ``masked`` is the text without its secrets, or NULL if it has none. Positions count characters from
    0, the end is exclusive. A NULL text is empty. ``vocabulary_file`` defaults
    to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, masked string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(path)
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                known = known_secrets(text)
                spans = known + random_strings(text, known, vocabulary)
                kinds = [kind for _, _, kind in known]
                rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                             hashlib.sha256(written(known).encode()).hexdigest(), written(spans),
                             mask(text, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked"])

    return scan(text.cast("string"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id`` and the counts, digest and spans of ``secrets_in``."""
    return docs.select("doc_id", secrets_in(F.col("text")).alias("found")) \
        .select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", "found.base_sha256", "found.spans")


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read(spark, root, "documents"))
