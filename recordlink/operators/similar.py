"""Pairs of similar sets, found without comparing all pairs.

Two sets whose Jaccard similarity reaches a threshold share an element among
their rarest few, so only sets that meet at such an element are compared:

1. Elements are numbered from rare to common, and each set is ordered by these
   numbers.
2. A set of n elements is listed under its first n - ceil(threshold * n) + 1
   elements (its prefix). Two sets whose first common element lies behind
   either prefix share too few.
3. The sets listed under an element are compared in tasks, many at a time. Each
   set has a 64-bit mask in which every element flips a bit; bits that differ
   are elements that differ, so counting them rules out nearly all pairs. Only
   the others have their elements compared.

A pair is kept at its first common element alone, so it appears once without
removing duplicates. Elements that nearly every set has are hardly ever in a
prefix. Where an element still lists very many sets, they are dealt to blocks,
and every two blocks meet in a group of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import stage

#: Sets in a block, on average. A group holds at most two blocks of one element, or elements with about as many sets.
BLOCK_SETS = 50_000
#: Sets compared at once with a stretch of others; their bits then stay in the processor's cache.
_ROWS, _WIDTH = 16, 2048
#: Pairs whose elements are compared at once, and numbers that this may take.
_PAIRS, _NUMBERS = 1 << 17, 1 << 22


def prefixes(sets: DataFrame, threshold: float, run: str) -> DataFrame:
    """One row per set and prefix element: ``id``, ``elements`` as numbers, rare ones first, ``element`` and its place ``at``."""
    members = sets.select("id", F.explode("elements").alias("element"))
    numbers = stage(members.groupBy("element").count().orderBy("count", "element")
                    .select("element", F.monotonically_increasing_id().alias("number")), f"{run}/numbers")
    ordered = stage(members.join(numbers, "element").groupBy("id").agg(F.sort_array(F.collect_list("number")).alias("elements")),
                    f"{run}/ordered")
    # Rounding may only make a prefix longer, which costs time but loses no pair.
    least = F.ceil(F.size("elements") * threshold - 1e-9).cast("int")
    return ordered.select("id", "elements", F.posexplode(F.slice("elements", F.lit(1), F.size("elements") - least + 1))
                          .alias("at", "element"))


def groups_to_compare(listed: DataFrame) -> DataFrame:
    """The rows of ``prefixes`` in groups, named by ``part``, ``low`` and ``high``, in which all pairs under an element meet.

    An element with few sets shares a group with others. The sets of a larger one are dealt to blocks
    (``block``), and a group has the blocks ``low`` and ``high``, or one block alone.
    """
    counts = listed.groupBy("element").count()
    parts = max(1, (counts.agg(F.sum("count")).first()[0] or 0) // BLOCK_SETS)
    large = counts.where(F.col("count") > BLOCK_SETS).select("element", F.ceil(F.col("count") / BLOCK_SETS).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    return listed.join(F.broadcast(large), "element", "left") \
        .withColumn("part", F.when(F.col("blocks").isNull(), -1 - F.pmod(F.xxhash64("element"), F.lit(parts))).otherwise(F.col("element"))) \
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "element", "at", "id", "elements")


def _masks(elements: np.ndarray, starts: np.ndarray, factor: int) -> np.ndarray:
    bits = np.uint64(1) << ((elements.astype(np.uint64) + np.uint64(1)) * np.uint64(factor) >> np.uint64(58))
    return np.bitwise_xor.reduceat(bits, starts)


def _shared(elements: np.ndarray, starts: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of sets, how many elements they share and the first of these."""
    width = int(max(sizes[one].max(), sizes[other].max()))
    place = np.arange(width)
    # Fillers are negative and all different, so they equal nothing.
    both = np.concatenate([
        np.where(place < sizes[s][:, None], elements[np.minimum(starts[s][:, None] + place, len(elements) - 1)], filler - place)
        for s, filler in ((one, -1), (other, -1 - width))], axis=1)
    both.sort(axis=1)
    equal = both[:, 1:] == both[:, :-1]
    return equal.sum(axis=1), both[np.arange(len(both)), equal.argmax(axis=1)]


def _close(rows: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of the similar sets in a group of ``groups_to_compare``, and their similarity."""
    lists = pa.concat_arrays(rows["elements"].chunks)
    offsets = lists.offsets.to_numpy()
    elements = lists.values.to_numpy()[:offsets[-1]]
    element, sizes = rows["element"].to_numpy(), np.diff(offsets)
    order = np.lexsort((sizes, element))
    first_mask, second_mask = (_masks(elements, offsets[:-1], f)[order] for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
    starts, sizes, element = offsets[:-1][order], sizes[order], element[order]
    at, block = rows["at"].to_numpy()[order], rows["block"].to_numpy()[order]
    two_blocks = rows["low"][0] != rows["high"][0]
    ends = np.searchsorted(element, element, side="right")
    differing = (1 - threshold) / (1 + threshold)

    def confirmed(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        total = sizes[one] + sizes[other]
        likely = np.bitwise_count(second_mask[one] ^ second_mask[other]) <= total * differing + 1e-9
        one, other, total = one[likely], other[likely], total[likely]
        widest = np.argsort(sizes[other], kind="stable")
        done = 0
        while done < len(one):
            step = max(1, _NUMBERS // int(2 * sizes[other[widest[min(done + _PAIRS, len(one)) - 1]]]))
            some = widest[done:done + min(step, _PAIRS)]
            shared, first = _shared(elements, starts, sizes, one[some], other[some])
            similarity = shared / (total[some] - shared)
            kept = (first == element[one[some]]) & (similarity >= threshold)
            yield order[one[some][kept]], order[other[some][kept]], similarity[kept]
            done += len(some)

    # The smaller set of a pair, which comes first, needs enough elements from the common one on.
    leading = np.flatnonzero(sizes - at >= 2 * threshold / (1 + threshold) * sizes - 1e-9)
    differ, count, near = (np.empty(_ROWS * _WIDTH, t) for t in (np.uint64, np.uint8, bool))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for i in range(0, len(leading), _ROWS):
        ones = leading[i:i + _ROWS]
        for lo in range(ones[0] + 1, ends[ones[-1]], _WIDTH):
            hi = min(lo + _WIDTH, ends[ones[-1]])
            shape, n = (len(ones), hi - lo), len(ones) * (hi - lo)
            most = np.minimum((sizes[ones].max() + sizes[lo:hi]) * differing + 1e-9, 64).astype(np.uint8)
            np.bitwise_xor(first_mask[ones][:, None], first_mask[lo:hi], out=differ[:n].reshape(shape))
            np.bitwise_count(differ[:n], out=count[:n])
            np.less_equal(count[:n].reshape(shape), most, out=near[:n].reshape(shape))
            hits = np.flatnonzero(near[:n])
            one, other = ones[hits // (hi - lo)], lo + hits % (hi - lo)
            kept = (other > one) & (element[one] == element[other])
            if two_blocks:
                kept &= block[one] != block[other]
            found.append((one[kept], other[kept]))
            waiting += len(found[-1][0])
            if waiting >= _PAIRS or len(found) >= _PAIRS:
                yield from confirmed(*map(np.concatenate, zip(*found)))
                found, waiting = [], 0
    if waiting:
        yield from confirmed(*map(np.concatenate, zip(*found)))


def similar_pairs(sets: DataFrame, threshold: float, run: str) -> DataFrame:
    """All pairs of sets with a Jaccard similarity of at least ``threshold``, above 0.

    ``sets`` has a unique, orderable ``id`` and ``elements``, an array of distinct
    values; empty sets are similar to nothing. Returns ``a``, ``b`` (``a`` < ``b``)
    and ``similarity``. Intermediate tables are written to the folder ``run``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        ids = pa.concat_arrays(rows["id"].chunks)
        for one, other, similarity in _close(rows, threshold):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(one)), ids.take(pa.array(other)), pa.array(similarity)],
                                             names=["one", "other", "similarity"])

    id_type = sets.schema["id"].dataType
    found = T.StructType([T.StructField("one", id_type), T.StructField("other", id_type), T.StructField("similarity", T.DoubleType())])
    # A small table can make many comparisons, so the partitions are not merged by size.
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups_to_compare(prefixes(sets, threshold, run)).repartition(partitions, "part", "low", "high") \
        .groupBy("part", "low", "high").applyInArrow(compare, found) \
        .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "similarity")
