"""Best-fit packing of token sequences by a configuration linear program.

Documents become pieces of at most one sequence. Only the histogram of piece
lengths, which has as many entries as a sequence has tokens, goes to the driver.
There, long pieces fall into length classes, and a linear program chooses
configurations: sets of classes that fit into one sequence. Multiplicative
weights solve it: the classes have prices, a knapsack dynamic program finds the
configuration worth most, and the prices of what it covers fall. The rounded
solution is filled with real lengths, and the rest, with all short pieces, goes
where it fits best.

The outcome is a list of patterns (lengths, and how many sequences look like
that) whose size does not depend on the number of documents. The pieces of a
length are numbered in Spark, and a number determines the pattern, the sequence
and the place in it.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import Run, read

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

#: Length classes of the linear program, and the share of uncovered pieces at which it stops.
_CLASSES = 128
_STEP = 0.1
_ROUNDS = 4000


class TokenIds(dict):
    """Token ids of words as little-endian 32-bit bytes, kept for words seen lately.

    The vocabulary never joins tokens across white space, nor an ASCII letter or
    digit with a full stop or comma after it, so a text's ids are those of its
    words in turn. Splitting there lets most words of a text be looked up. A
    control string of the vocabulary in a text gets the id that it has there.
    """

    limit = 500_000
    _plain = re.compile(r"[a-z]+")
    _separators = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and len(word) > 1 and word[-2].isascii() and word[-2].isalnum():
            value = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and "<|" not in word and word.lower() != word:
            value = self[word.lower()]
        elif self._plain.fullmatch(word):
            value = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
        else:
            value = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str | None) -> bytes:
        words = (text or "").split()
        if text and self._separators.search(text):  # white space to Python, but not to the vocabulary
            words = filter(None, text.split(" "))
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One table of known words per Python worker, which outlasts a task."""
    return TokenIds(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each whole text, end it with ``end_id`` and cut it where it exceeds ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of.of(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """How many of each class (``i + 1`` units long) to take into ``len(prices)`` units for the highest price."""
    size = len(prices)
    worth, choice = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        options = prices[:room] + worth[room - 1::-1][:room]
        choice[room] = options.argmax()
        worth[room] = options[choice[room]]
    found, room = np.zeros(size, int), size
    while room > 0:
        found[choice[room]] += prices[choice[room]] > 0  # else a unit left open
        room -= choice[room] + 1
    return found


def configurations(counts: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Fractional covering of ``counts`` pieces per class by configurations, with multiplicative weights."""
    present = counts > 0
    covered, weight = np.zeros(len(counts)), present.astype(float)
    chosen: dict[bytes, float] = {}
    for _ in range(_ROUNDS):
        if not present.any() or covered[present].min() >= 1 / _STEP:
            break
        best = best_configuration(np.where(present, weight / np.maximum(counts, 1), 0))
        used = best > 0
        amount = (counts[used] / best[used]).min()
        gain = amount * best[used] / counts[used]
        covered[used] += gain
        weight[used] *= np.exp(-_STEP * len(counts) ** 0.5 * gain)
        weight /= weight.max()
        chosen[best.tobytes()] = chosen.get(best.tobytes(), 0.0) + amount
    least = covered[present].min() if present.any() else 1
    if not least:
        return []
    return [(np.frombuffer(key, int), amount / least) for key, amount in chosen.items()]


class Stock:
    """Pieces not packed yet, by length."""

    def __init__(self, histogram: dict[int, int]):
        self.left = dict(histogram)
        self.lengths = sorted(histogram)

    def longest(self, room: int, above: int = 0) -> int:
        """The longest length that fits into ``room`` and exceeds ``above``, or 0."""
        at = bisect_right(self.lengths, room) - 1
        return self.lengths[at] if at >= 0 and self.lengths[at] > above else 0

    def take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if not self.left[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns that pack all pieces: how many of each length a sequence holds, and the number of such sequences."""
    unit = -(-capacity // _CLASSES)
    small = capacity // 16
    counts = np.zeros(capacity // unit, int)
    for length, n in histogram.items():
        if length > small and length <= len(counts) * unit:
            counts[-(-length // unit) - 1] += n
    stock, patterns = Stock(histogram), []

    def fill(taken: dict[int, int], times: int) -> None:
        """Top up ``times`` equal sequences with the longest pieces that fit, splitting them where a length runs out."""
        jobs = [(taken, times)]
        while jobs:
            taken, times = jobs.pop()
            room = capacity - sum(length * n for length, n in taken.items())
            length = stock.longest(room)
            if not length:
                patterns.append((taken, times))
                continue
            each = min(room // length, max(1, stock.left[length] // times))
            full = min(times, stock.left[length] // each)
            stock.take(length, full * each)
            if full < times:
                jobs.append((taken, times - full))
            jobs.append((taken | {length: taken.get(length, 0) + each}, full))

    for configuration, amount in sorted(configurations(counts), key=lambda c: (-c[1], c[0].tobytes())):
        times = int(amount)
        while times:
            taken: dict[int, int] = {}
            most = times
            for i in np.flatnonzero(configuration)[::-1]:
                need = int(configuration[i])
                while need:
                    length = stock.longest(min(capacity, int(i + 1) * unit), int(i) * unit)
                    free = stock.left[length] - taken.get(length, 0) if length else 0
                    if free <= 0:
                        break
                    each = min(need, free)
                    taken[length] = taken.get(length, 0) + each
                    need -= each
                    if need:
                        break
                if need:
                    most = 0
                    break
            if not most:
                break
            most = min(most, *(stock.left[length] // n for length, n in taken.items()))
            for length, n in taken.items():
                stock.take(length, most * n)
            fill(taken, most)
            times -= most
    while stock.lengths:
        length = stock.lengths[-1]
        each = min(capacity // length, stock.left[length])
        times = stock.left[length] // each
        stock.take(length, times * each)
        fill({length: each}, times)
    return patterns


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of: first number, first sequence, pieces per sequence, offset in the sequence."""
    numbered: dict[int, int] = {}
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for taken, times in patterns:
        offset = 0
        for length, each in sorted(taken.items(), reverse=True):
            first = numbered.get(length, 0)
            places.setdefault(length, []).append((first, sequence, each, offset))
            numbered[length] = first + each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences have no gaps: their pieces' offsets start at 0 and follow one
    another. ``pieces`` also needs ``doc_id`` and ``piece``, which number the
    pieces of a length; rows equal in both may swap places. It should be a
    written table, as it is read several times. An empty table stays empty.
    """
    spark = pieces.sparkSession
    run = Run(spark, "pack")
    sums = pieces.groupBy("length").count().collect()
    places = _places(plan({r["length"]: r["count"] for r in sums}, capacity))

    # Number the pieces of a length from the counts of small groups of documents.
    groups = F.lit(max(1, sum(r["count"] for r in sums) // 2000))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    by_length = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = run.saved(grouped.groupBy("length", "group").count()
                       .select("length", "group", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("first")),
                       "starts")
    in_group = Window.partitionBy("group", "length").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("number", F.row_number().over(in_group) - 1) \
        .join(starts, ["group", "length"]).withColumn("number", F.col("number") + F.col("first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for value in np.unique(lengths):
            at = np.flatnonzero(lengths == value)
            table = places[value]
            row = table[np.searchsorted(table[:, 0], numbers[at], "right") - 1]
            inside = numbers[at] - row[:, 0]
            sequence[at] = row[:, 1] + inside // row[:, 2]
            offset[at] = row[:, 3] + inside % row[:, 2] * value
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return numbered.withColumn("place", place("length", "number")) \
        .select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of ``capacity`` tokens as possible.

    ``docs`` needs ``doc_id`` and ``text``. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Returns one row
    per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset``. Every text ends with ``end_id``, and
    a NULL text is only that. Rows that share a ``doc_id`` are all packed.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    run = Run(docs.sparkSession, "pack_documents")
    return pack(run.saved(token_pieces(docs, path, capacity, end_id), "pieces"), capacity)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents."""
    return pack_documents(read(spark, root, "documents"))
