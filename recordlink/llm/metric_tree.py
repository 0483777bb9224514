"""Exact search for the highest inner products with M-trees.

An M-tree keeps vectors in pages. A node stores a central vector, the radius
that covers everything below it and its distance from the parent's centre. Best-
first search opens the nodes with the nearest possible content first. Once it
has enough results, the triangle inequality rules out whole nodes and single
vectors from the stored distances, without computing theirs.

Inner products are no metric, but they order vectors like a distance does once
each vector gets a further coordinate that makes all equally long (and queries
get 0 there).

Spark deals the vectors into trees of bounded size and the queries into blocks.
Each tree answers each block with its own best results, of which the best are
taken.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

NEIGHBOURS = 5
#: Least number of trees, so that tasks are even, and most vectors of a tree and queries of a block.
TREES = 64
TREE_VECTORS = 50_000
BLOCK_QUERIES = 2_000
PAGE = 256
FANOUT = 4


class Node:
    """A page: ``rows`` and their distances from the centre in a leaf, or child nodes."""

    __slots__ = ("centre", "centres", "children", "distances", "parents", "radii", "radius", "rows")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int):
        self.centre = centre
        distances = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
        self.radius = float(distances.max())
        self.children: list[Node] = []
        if len(rows) <= PAGE:
            self.rows, self.distances = rows, distances
            return
        pivots = rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]
        squares = (points[pivots] ** 2).sum(axis=1)
        nearest = (squares - 2 * points[rows] @ points[pivots].T).argmin(axis=1)
        if (nearest == nearest[0]).all():  # equal vectors, for instance
            nearest = np.arange(len(rows)) * FANOUT // len(rows)
        self.children = [Node(points, rows[nearest == i], int(pivots[i])) for i in np.unique(nearest)]
        self.centres = np.array([child.centre for child in self.children])
        self.radii = np.array([child.radius for child in self.children])
        self.parents = np.sqrt(((points[self.centres] - points[centre]) ** 2).sum(axis=1))


class MetricTree:
    """An M-tree over integer vectors, exact while a vector's squared length stays below 2**52."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors ** 2).sum(axis=1)
        self.longest = float(squares.max())
        self.ids, self.vectors = ids, vectors
        self.points = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.root = Node(self.points, np.arange(len(ids)), 0)

    def search(self, query_id: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Up to ``count`` pairs of score and id, highest score first, ties by smaller id, without the query itself."""
        length = float(query @ query) + self.longest
        best: list[tuple[float, int]] = []  # a heap with the worst result first
        bound = np.inf

        def distance(rows: np.ndarray | int) -> np.ndarray:
            return np.sqrt(np.maximum(length - 2 * (self.vectors[rows] @ query), 0))

        queue = [(0.0, 0, self.root, float(distance(self.root.centre)))]
        order = 0
        while queue:
            least, _, node, away = heapq.heappop(queue)
            if least > bound:
                break
            if not node.children:
                rows = node.rows[np.abs(away - node.distances) <= bound]
                for score, vec_id in zip((self.vectors[rows] @ query).tolist(), self.ids[rows].tolist()):
                    if vec_id == query_id:
                        continue
                    if len(best) < count:
                        heapq.heappush(best, (score, -vec_id))
                    elif (score, -vec_id) > best[0]:
                        heapq.heapreplace(best, (score, -vec_id))
                if len(best) == count:
                    bound = np.sqrt(max(length - 2 * best[0][0], 0)) * (1 + 1e-9) + 1e-6
                continue
            open_ = np.flatnonzero(np.abs(away - node.parents) - node.radii <= bound)
            distances = distance(node.centres[open_])
            for i, near in zip(open_.tolist(), distances.tolist()):
                least = near - node.radii[i]
                if least <= bound:
                    order += 1
                    heapq.heappush(queue, (max(least, 0.0), order, node.children[i], near))
        return [(int(score), -vec_id) for score, vec_id in sorted(best, reverse=True)]


def in_units(vector: Column, scale: int = 256) -> Column:
    """Each component ``x`` as the integer ``floor(scale * x)``; NULL if one is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def highest_products(vectors: DataFrame, queries: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the highest inner product for each row that ``queries`` selects.

    ``vectors`` needs ``vec_id`` and ``units``, an integer array. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Rows whose id or vector is NULL or empty take no part, a
    row is no result of a query with its own id, and only vectors of equal length
    are compared.
    """
    rows = vectors.where("vec_id IS NOT NULL AND size(units) > 0").select(
        F.col("vec_id").cast("long").alias("vec_id"), "units", F.size("units").alias("dims"), queries.alias("asks"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    trees = max(TREES, -(-sizes[0] // TREE_VECTORS))
    blocks = max(1, -(-sizes[1] // BLOCK_QUERIES))
    key = F.xxhash64("vec_id")
    stored = rows.withColumn("tree", F.pmod(key, F.lit(trees)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False))
    asked = rows.where("asks").withColumn("block", F.pmod(F.shiftrightunsigned(key, 20), F.lit(blocks)).cast("int")) \
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        ids, units = group["vec_id"].to_numpy(), np.stack(group["units"].to_numpy()).astype(float)
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = MetricTree(ids[~asks], units[~asks])
        found = [(query_id, vec_id, score) for query_id, query in zip(ids[asks].tolist(), units[asks])
                 for score, vec_id in tree.search(query_id, query, count)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = stored.unionByName(asked).groupBy("dims", "tree", "block") \
        .applyInPandas(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def highest_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    vectors = read(spark, root, "embeddings").select("vec_id", in_units(F.col("embedding")).alias("units"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0)
