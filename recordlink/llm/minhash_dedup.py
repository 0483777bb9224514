"""Near-duplicate documents by MinHash, banding and connected components.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Documents joined by a chain of links form a
component, and one document of each is kept.

1. Every text becomes its shingle set, and equal sets collapse to their
   smallest document, so thousands of exact copies cost no more than one.
2. Each set gets many universal hash minima. Runs of minima form bands; two
   sets with an equal band are candidates. The number of bands follows from
   the threshold, so that a true link is missed with a probability below
   ``MISS``.
3. Candidates are verified on their minima before they are grouped. Members of a
   band are first compared with its smallest member. Only where that leaves
   several groups in a band are the members outside the largest one compared
   with all others, in blocks. The connected components of the pairs that agree
   are candidate groups: a link can only lie inside one, and texts that merely
   share a template form none.
4. Groups are cut into cells of bounded size that cover every pair of
   members. In a cell, the minima rule out documents without a similar
   partner; the links of the others are confirmed on full shingle sets, and a
   cell returns at most one link per document, enough to keep what is
   connected.
5. Alternating large-star and small-star steps turn the links into
   components.

The work on a group grows with the square of its number of different texts,
in blocks of ``CELL_DOCS`` documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import Run, read
from .words import shingle_set

BAND_ROWS = 6
MISS = 1e-6
CELL_DOCS = 1000
CELL_SHINGLES = 2_000_000
#: Band members that one call compares.
CALL_ROWS = 20_000
_CHUNK = 256


def band_count(threshold: float) -> int:
    """Bands needed to miss a pair at the threshold with a probability of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-threshold ** BAND_ROWS))


class Minima:
    """Minima of ``count`` universal hash functions over a set of shingles."""

    def __init__(self, count: int, seed: int = 20_240_229):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2 ** 32, count, dtype=np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2 ** 32, count, dtype=np.uint32)
        self.buffer = np.empty((_CHUNK, count), np.uint32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        low = shingles.astype(np.uint32)
        best = np.full(len(self.factors), 2 ** 32 - 1, np.uint32)
        for start in range(0, len(low), _CHUNK):
            part = low[start:start + _CHUNK, None]
            values = self.buffer[:len(part)]
            np.multiply(part, self.factors, out=values)
            np.add(values, self.shifts, out=values)
            np.minimum(best, values.min(axis=0), out=best)
        return best


def _sketch(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), its ``bands`` and ``signature``.

    The signature keeps one byte of each minimum. Different minima agree in it by
    chance, so it may overrate a similarity slightly but never underrates it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = Minima(bands * BAND_ROWS)
        for batch in batches:
            sizes, keys, band_keys, signatures = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if not len(shingles) or not doc_id.is_valid:
                    keys.append(None)
                    band_keys.append(None)
                    signatures.append(None)
                    continue
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signature = minima.of(shingles)
                signatures.append(signature.astype(np.uint8).tobytes())
                band_keys.append([
                    xxhash.xxh3_64_intdigest(signature[i * BAND_ROWS:(i + 1) * BAND_ROWS].tobytes(), i) - 2 ** 63
                    for i in range(bands)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(band_keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def _matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def _agreeing(pairs: DataFrame, least: float) -> DataFrame:
    """``src, dst`` of the pairs whose ``signature`` and ``other`` agree in a share of at least ``least``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = _matrix(batch.column(2).to_pylist()) == _matrix(batch.column(3).to_pylist())
                yield batch.select([0, 1]).filter(pa.array(same.mean(axis=1) >= least))

    return pairs.select("src", "dst", "signature", "other").mapInArrow(rows, "src long, dst long")


def _joining(labels: np.ndarray, signatures: np.ndarray, least: float) -> tuple[list[int], list[int]]:
    """Pairs of rows that agree and join rows of different labels; what they join counts as one label from then on."""
    labels = labels.copy()
    names, counts = np.unique(labels, return_counts=True)
    src: list[int] = []
    dst: list[int] = []
    for i in np.flatnonzero(labels != names[counts.argmax()]):
        close = np.flatnonzero((signatures == signatures[i]).mean(axis=1) >= least)
        if (labels[close] == labels[i]).all():
            continue
        joined, first = np.unique(labels[close], return_index=True)
        src += [i] * len(first)
        dst += close[first].tolist()
        labels[np.isin(labels, joined)] = labels[i]
        if (labels == labels[i]).all():
            break
    return src, dst


def _candidate_ties(run: Run, sketch: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``src, dst`` that connect all sets with an equal band and a likeness of at least ``least``."""
    own = sketch.join(sets.withColumnRenamed("rep", "doc_id"), ["set_key", "doc_id"]) \
        .withColumnRenamed("doc_id", "node")
    buckets = own.select("node", F.explode("bands").alias("band"))
    signatures = own.select("node", "signature")
    pivots = run.saved(buckets.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
                       .where("pivot < last").drop("last"), "pivots")
    members = run.saved(buckets.join(pivots, "band"), "members")
    pairs = members.where("node <> pivot").select(F.col("node").alias("src"), F.col("pivot").alias("dst")).distinct() \
        .join(signatures.withColumnRenamed("node", "src"), "src") \
        .join(signatures.toDF("dst", "other"), "dst")
    to_pivot = run.saved(_agreeing(pairs, least), "to_pivot")

    # Sets that agree with the same pivot are in one group already. Bands that hold several groups stay open.
    labels = to_pivot.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labelled = run.saved(members.join(labels, "node", "left")
                         .select("band", "node", F.coalesce("label", "node").alias("label")), "labelled")
    left = F.col("total") - F.col("most.n")
    blocks = run.saved(labelled.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("total")).where(left > 0).select(
        "band", F.col("most.label").alias("largest"), "total", F.ceil(left / CELL_DOCS).cast("int").alias("outer"),
        F.when(F.col("total") <= CELL_DOCS, 0).otherwise(F.ceil(F.col("most.n") / CELL_DOCS)).cast("int")
        .alias("inner")), "blocks")
    calls = math.ceil((blocks.agg(F.sum("total")).first()[0] or 1) / CALL_ROWS)
    # Members of the largest group need not meet one another, so each goes only to the blocks of the others.
    within = F.col("label") == F.col("largest")
    block = F.when(~within, F.expr("pmod(xxhash64(node), outer)")) \
        .when(F.col("inner") > 0, F.expr("outer + pmod(xxhash64(node), inner)")).otherwise(0).cast("int")
    cells = labelled.join(blocks, "band").withColumn("block", block).withColumn("other", F.explode(F.sequence(
        F.lit(0), F.when(within, F.col("outer") - 1).otherwise(F.col("outer") + F.col("inner") - 1)))) \
        .select("node", "label", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))
                .alias("cell")).join(signatures, "node")

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, names = rows["node"].to_numpy(), rows["label"].to_numpy()
        matrix = _matrix(rows["signature"].tolist())
        src, dst = [], []
        for at in rows.groupby("cell").indices.values():
            one, other = _joining(names[at], matrix[at], least)
            src += nodes[at[one]].tolist()
            dst += nodes[at[other]].tolist()
        return pd.DataFrame({"src": src, "dst": dst}, dtype="int64")

    across = cells.groupBy(F.pmod("cell", F.lit(calls)).alias("call")).applyInPandas(tie, "src long, dst long")
    ties = run.saved(to_pivot.unionByName(across).where("src <> dst").distinct(), "ties")
    run.drop("pivots", "members", "to_pivot", "labelled", "blocks")
    return ties


def _spanning(adjacent: np.ndarray) -> tuple[list[int], list[int]]:
    """For each connected part of an adjacency matrix, a tie from its first node to each other one."""
    left = np.ones(len(adjacent), bool)
    src: list[int] = []
    dst: list[int] = []
    for start in range(len(adjacent)):
        if not left[start]:
            continue
        left[start] = False
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(adjacent[front].any(axis=0) & left)
            left[front] = False
            src += [start] * len(front)
            dst += front.tolist()
    return src, dst


def _similar(signatures: np.ndarray, least: float) -> np.ndarray:
    """Which rows agree with some other row in a share of at least ``least`` of their minima."""
    found = np.zeros(len(signatures), bool)
    for i in range(len(signatures) - 1):
        if not found[i] or not found[i + 1:].all():
            close = (signatures[i + 1:] == signatures[i]).mean(axis=1) >= least
            found[i] |= close.any()
            found[i + 1:] |= close
    return found


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen > 1  # the rest is shared by nobody
    column = (np.cumsum(common) - 1)[column[keep := common[column]]]
    owner = owner[keep]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(common.sum()), 2048):
        lo, hi = np.searchsorted(column, [first, first + 2048])
        block = np.zeros((len(sets), 2048), np.float32)
        block[owner[lo:hi], column[lo:hi] - first] = 1
        shared += block @ block.T
    return shared


def _links(cells: DataFrame, width: int, threshold: float, count: int, least: float) -> DataFrame:
    """Confirmed links inside each cell: ``src``, ``dst``."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        minima = Minima(count)
        rows = rows.drop_duplicates(["node", "text"])
        ids = rows["node"].to_numpy()
        sets = [shingle_set(text, width) for text in rows["text"]]
        close = np.flatnonzero(_similar(np.stack([minima.of(s) for s in sets]), least))
        if not len(close):
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        ids, sets = ids[close], [sets[i] for i in close]
        sizes = np.array([len(s) for s in sets], float)
        shared = shared_counts(sets).astype(float)
        union = sizes[:, None] + sizes - shared
        src, dst = _spanning(shared * 1000 >= round(threshold * 1000) * union)
        return pd.DataFrame({"src": ids[src], "dst": ids[dst]}, dtype="int64")

    return cells.groupBy("component", "a", "b").applyInPandas(confirm, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link near-duplicate documents and choose one of each component.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles`` (size
    of its set), ``component_id`` (smallest ``doc_id`` that its links reach,
    itself included) and ``kept`` (whether it is that document). ``threshold``
    counts in steps of 0.001.

    A text shorter than ``width`` words is one shingle. A NULL text, or one
    without words, has an empty set and links with nothing. Rows that share a
    ``doc_id`` are one document, linked by any of its texts. A NULL ``doc_id`` links with nothing and is
    kept, with a NULL component. An empty table gives an empty result.
    """
    run = Run(docs.sparkSession, "near_duplicates")
    bands = band_count(threshold)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = run.saved(_sketch(texts, width, bands), "sketch")
    sets = run.saved(sketch.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep")), "sets")
    # A link falls short of this share of equal minima with a probability below ``MISS``.
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / (bands * BAND_ROWS))
    ties = _candidate_ties(run, sketch, sets, least)
    ends = ties.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = run.saved(connected_components(ends, ties, written=True, folder=f"{run.folder}/group_rounds"), "groups")
    run.drop("ties", "group_rounds")

    members = groups.join(sketch.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    cuts = run.saved(members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("node") / CELL_DOCS, F.sum("n_shingles") / CELL_SHINGLES)).cast("int")
        .alias("cuts")), "cuts")
    block = F.expr("pmod(xxhash64(node), cuts)").cast("int")
    placed = groups.join(cuts, "component") \
        .withColumn("block", block) \
        .withColumn("other", F.explode(F.expr("sequence(0, cuts - 1)"))) \
        .select("node", "component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    cells = placed.join(texts.withColumnRenamed("doc_id", "node"), "node")
    several = sketch.where("set_key IS NOT NULL").withColumn("hash", F.xxhash64("set_key")).groupBy("doc_id") \
        .agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("doc_id")
    same_id = sketch.join(several, "doc_id").join(sets, "set_key") \
        .select(F.col("doc_id").alias("src"), F.col("rep").alias("dst"))
    links = run.saved(_links(cells, width, threshold, bands * BAND_ROWS, least).unionByName(same_id), "links")
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links,
                                  written=True, folder=f"{run.folder}/link_rounds")

    of_set = run.saved(sets.join(linked.withColumnRenamed("node", "rep"), "rep", "left")
                       .select("set_key", F.coalesce("component", "rep").alias("component")), "components")
    run.drop("sets", "groups", "cuts", "links", "link_rounds")
    component = F.coalesce("component", "doc_id")
    return sketch.drop("bands", "signature").join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read(spark, root, "documents"), width=3, threshold=0.85)
