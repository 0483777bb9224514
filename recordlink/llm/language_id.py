"""Language identification by compression with per-language dictionaries.

A text compresses best with a dictionary of its own language. Training keeps a
bounded sample of labelled texts per language as the raw content of a Zstandard
dictionary. Prediction encodes the whole text with each dictionary, in blocks
of ``BLOCK_BYTES`` so that every part of a long text counts alike, and takes
the language with the fewest bytes. Only letters are encoded, in lower case:
symbols, digits and shouting say nothing about the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

UNKNOWN = "und"
#: So many different labelled texts per language are used, and so many pieces from all over each.
SAMPLE_TEXTS = 120
PIECES = 5
PIECE_CHARS = 100
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1024
#: A text of at least so many letters is rejected when the second language needs hardly more bytes.
JUDGED_LETTERS = 400
NARROW_MARGIN = 0.002

_WORD = re.compile(r"[^\W\d_]+")
#: Zstandard stores a short block as it is unless it shrinks; a run of blanks ahead of it always does.
_LEAD = b" " * 48


def letters(text: str | None) -> str:
    """The words of a text in lower case, without digits, symbols and marks."""
    return " ".join(_WORD.findall((text or "").lower()))


def train(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary per language from ``text`` and ``lang``, the language with the most rows first.

    Rows whose text or language is NULL teach nothing. Of each language, the
    different texts with the smallest hashes are used, so copies do not matter
    and equal tables give equal dictionaries.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")) \
        .where("text IS NOT NULL AND lang IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    counts = {r["lang"]: r for r in rows.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct("hash").alias("different")).collect()}
    if not counts:
        return {}
    # Twice as many as needed are drawn, so that the smallest hashes are among them although the count is an estimate.
    most = F.create_map(*[F.lit(x) for lang, r in sorted(counts.items())
                          for x in (lang, min(2 ** 63 - 1, 2 ** 65 * SAMPLE_TEXTS // max(1, r["different"]) - 2 ** 63))])
    step = F.greatest(F.lit(PIECE_CHARS), F.ceil((F.char_length("text") - PIECE_CHARS) / (PIECES - 1)).cast("int"))
    pieces = F.array(*[F.substring("text", F.lit(1) + i * step, F.lit(PIECE_CHARS)) for i in sorted(range(PIECES), key=lambda i: i % (PIECES - 1))])
    sample = rows.where(F.col("hash") <= most[F.col("lang")]).select("lang", "hash", pieces.alias("pieces")) \
        .distinct().collect()
    texts: dict[str, list[list[str]]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x]["n"], x))}
    for row in sorted(sample, key=lambda row: (row["hash"], row["pieces"])):
        if len(texts[row["lang"]]) < SAMPLE_TEXTS:
            texts[row["lang"]].append([letters(piece) for piece in row["pieces"]])
    # One piece of every text before the next piece of any, first those from both ends.
    joined = {lang: " ".join(filter(None, chain.from_iterable(zip(*found)))) for lang, found in texts.items()}
    return {lang: content.encode()[:DICTIONARY_BYTES] for lang, content in joined.items() if content}


class Classifier:
    """Encodes texts with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.coders = {}
        for lang, content in dictionaries.items():
            settings = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=16, chain_log=16, search_log=3, min_match=3, target_length=16,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False)
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.coders[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, the share of bytes it saves over the second best, and whether that is decisive."""
        content = letters(text).encode()
        if not content or not self.coders:
            return UNKNOWN, 0.0, False
        blocks = [_LEAD + content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = {lang: sum(len(coder.compress(b)) for b in blocks) for lang, coder in self.coders.items()}
        best = min(sizes, key=sizes.get)  # of equal ones the first, which has the most labelled rows
        second = min((size for lang, size in sizes.items() if lang != best), default=0)
        margin = 1 - sizes[best] / second if second else 1.0
        return best, margin, margin >= NARROW_MARGIN or len(content) < JUDGED_LETTERS


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct column ``lang``, ``score`` (0 to 1) and ``accepted`` for whole texts.

    A NULL text, or one without letters, is ``und`` with score 0 and not
    accepted, and so is every text when nothing was learned. A text with two
    almost equally good languages is not accepted; a very short one is, since
    it cannot show a margin.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return predict(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from the labels of three quarters of them.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row per input
    row: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted``.
    """
    dictionaries = train(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language_of(F.col("text"), dictionaries).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents."""
    return identify_languages(read(spark, root, "documents"))
