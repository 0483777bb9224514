"""Packing of token sequences without padding, shortest pack first over the length histogram.

Training sequences have a fixed length, and a shorter one is padded unless its
length is a power of two. The total number of tokens therefore says which packs
are needed: full ones, and one for each binary digit of what remains.

Only the histogram of lengths goes to the driver. It places lengths longest
first, all documents of a length at once, always into the shortest packs, which
have the most room. Packs are not listed one by one: equal ones form a pattern
with a count, and a placement moves some of them on to the next pattern. If a
length has more tokens than the shortest pack has room, then it fits nowhere;
the documents fill those packs and carry on as shorter ones. So only what is
placed last is cut, at most once per pack.

The number of placements depends on the longest pack, not on the documents. They
are joined back by length and by the documents' rank within a length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pack import END_ID, VOCABULARY, token_ids
from .tables import Run, read

SEQUENCE_TOKENS = 2048

PLACEMENT = ("length long, first_rank long, past_rank long, piece_start long, piece_length long, "
             "first_sequence long, offset long")


def token_blocks(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text in blocks of up to ``capacity``, numbered by task and length."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("task", pa.int32()), ("number", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task = token_ids(tokenizer_file), TaskContext.get().partitionId()
        numbers: dict[int, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of.of(text.as_py()) + end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    number = numbers[len(part)] = numbers.get(len(part), -1) + 1
                    rows.append((doc_id, start // 4, len(part) // 4, part, len(ids) // 4, task, number))
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, task int, number long")


def place_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the documents of each length go, as rows of ``PLACEMENT``.

    Documents ``first_rank`` to ``past_rank - 1`` of a length put the tokens from
    ``piece_start`` on into one sequence each, from ``first_sequence`` on, at
    ``offset``. All sequences are full; they hold ``capacity`` tokens, or a smaller
    power of two.
    """
    full, rest = divmod(sum(length * count for length, count in histogram.items()), capacity)
    #: Equal packs by the room they have: first sequence, number of packs, tokens in them.
    packs = {capacity: [(0, full, 0)] if full else []}
    for sequence, digit in enumerate((d for d in range(rest.bit_length()) if rest >> d & 1), full):
        packs.setdefault(1 << digit, []).append((sequence, 1, 0))
    #: Documents by the length that is left of them: whole length, first rank, number of documents, tokens placed.
    stock = {length: [(length, 0, count, 0)] for length, count in histogram.items() if count}
    longest, most_room, placements = capacity, capacity, []
    while longest:
        if not stock.get(longest):
            longest -= 1
            continue
        while not packs.get(most_room):
            most_room -= 1
        length, rank, documents, start = stock[longest].pop()
        sequence, equal, filled = packs[most_room].pop()
        count, piece = min(documents, equal), min(longest, most_room)
        placements.append((length, rank, rank + count, start, piece, sequence, filled))
        if documents > count:
            stock[longest].append((length, rank + count, documents - count, start))
        if longest > piece:
            stock.setdefault(longest - piece, []).append((length, rank, count, start + piece))
        if equal > count:
            packs[most_room].append((sequence + count, equal - count, filled))
        if most_room > piece:
            packs.setdefault(most_room - piece, []).append((sequence, count, filled + piece))
    return placements


def pack_lengths(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens that need no padding.

    ``docs`` needs ``doc_id`` and ``text``. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Every text ends
    with ``end_id``, and a NULL text is only that. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids`` (as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Pieces follow one another without gaps. Rows that share a
    ``doc_id`` are all packed, and an empty table stays empty.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    run = Run(spark, "pack_lengths")
    blocks = run.saved(token_blocks(docs, path, capacity, end_id), "blocks")
    counts = run.saved(blocks.groupBy("length", "task").count(), "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placements = spark.createDataFrame(place_lengths(histogram, capacity), PLACEMENT)

    # A block's rank within its length: those of earlier tasks, then its own number.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = blocks.join(first, ["length", "task"]).withColumn("rank", F.col("first") + F.col("number"))
    return ranked.join(F.broadcast(placements), "length") \
        .where("rank >= first_rank AND rank < past_rank") \
        .select("doc_id", (F.col("start") + F.col("piece_start")).alias("start"),
                F.col("piece_length").alias("length"),
                F.expr("substring(ids, CAST(4 * piece_start + 1 AS INT), CAST(4 * piece_length AS INT))").alias("ids"),
                "doc_tokens", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                "offset")


def pack_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of all documents lie, with a checksum of their token ids."""
    return pack_lengths(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
