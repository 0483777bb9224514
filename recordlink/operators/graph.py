"""Connected components over DataFrames.

Records that share a key (a social profile, a user name, an enriched contact)
belong together, and so do records linked through a chain of shared keys.
Linking every pair of records with one key would be quadratic in the size of
the largest group, and a generic handle can hold a third of all rows. Instead
every member of a group is linked to the group's smallest member (a star),
which costs one edge per member and keeps the same components.

Components are then found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014). Large-star links every neighbour larger than a node to the
smallest node of its neighbourhood; small-star links a node and its smaller
neighbours to the smallest of them. Each step is a grouped minimum and a
join, neither step adds edges beyond one per existing edge, and the graph
turns into one star per component, centred on its smallest node, in a
number of rounds that grows with the logarithm of the graph size. Every
round is written to the shared checkpoint folder and read back, so lineage
stays short and a lost executor recomputes at most one round; a round's
files are removed once the next round is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import new_run_folder, remove_own_folder

MAX_ROUNDS = 64
#: Rows of one key from which they are no longer gathered in one task.
LARGE_GROUP = 1_000_000
#: Times that weak nodes are removed in one job, once few are left to remove.
PEEL_STEPS = 5


def _own_table(df: DataFrame) -> DataFrame:
    """Write an aggregate before it is joined on the key it was grouped by.

    Straight from the aggregation it would arrive without an exchange of its
    own, and adaptive execution could not split a key that holds many rows.
    """
    return _saved(df, new_run_folder(df.sparkSession, "smallest_member"))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with their group's row in ``groups``, which has the group's number of rows in ``_n``.

    A join by key sorts all rows of a key in one task, and the centre of a large
    component has nearly all of them. Large groups are few, so they are sent to
    every task instead, and only rows of the others are exchanged. ``groups`` is
    read several times and should be a written table.
    """
    large = groups.where(F.col("_n") >= LARGE_GROUP)
    if large.isEmpty():
        return rows.join(groups, key).drop("_n")
    large = F.broadcast(large)
    rest = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col("_n") < LARGE_GROUP), key)
    return rows.join(large, key).unionByName(rest).drop("_n")


def star_edges(df: DataFrame, node: str, group: str) -> DataFrame:
    """Edges ``(src, dst)`` from each node of a group to the group's smallest node.

    Rows with a NULL node or a NULL group key make no edge. The per-group
    minimum is a hash aggregate, pre-aggregated in every task, so a huge group
    is never gathered in one place.
    """
    members = df.where(F.col(node).isNotNull() & F.col(group).isNotNull()) \
        .select(F.col(group).alias("_g"), F.col(node).alias("src"))
    smallest = _own_table(members.groupBy("_g").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("_n")))
    return _join_groups(members, smallest, "_g").where(F.col("src") != F.col("dst")).select("src", "dst")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, folder: str) -> DataFrame:
    """Link each neighbour above a node to the minimum of the node's neighbourhood, which is kept in ``folder``."""
    sym = _both_ways(edges)
    # A table of its own, for the reason given at ``_own_table``.
    low = _saved(sym.groupBy("src").agg(F.min("dst").alias("_m"), F.count(F.lit(1)).alias("_n")), folder)
    # Each input edge gives at most one output edge, so repeats cannot grow the
    # data; the small-star step that follows removes them.
    return _join_groups(sym, low, "src").where(F.col("dst") > F.col("src")) \
        .select(F.col("dst").alias("src"), F.least("src", "_m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    The centre of a large star is its smallest node, and so never the key here.
    The aggregate therefore needs no table of its own.
    """
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = down.groupBy("src").agg(F.min("dst").alias("_m"))
    j = down.join(low, "src")
    members = j.select(F.col("dst").alias("src"), F.col("_m").alias("dst")) \
        .unionByName(low.select("src", F.col("_m").alias("dst")))
    return members.where(F.col("src") != F.col("dst")).distinct()


def _saved(df: DataFrame, folder: str) -> DataFrame:
    """Write a round to ``folder`` in the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor recomputes at most the
    current round, from the previous round's files.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour, and that one has none.

    One grouped pass over both ends of every edge: per node, the smallest
    and largest smaller neighbour and whether it is some edge's smaller end.
    """
    down = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    ends = down.select(F.col("hi").alias("node"), F.col("lo").alias("below"), F.lit(False).alias("is_lo")) \
        .unionByName(down.select(F.col("lo").alias("node"), F.lit(None).cast(down.schema["lo"].dataType)
                                 .alias("below"), F.lit(True).alias("is_lo")))
    per_node = ends.groupBy("node").agg(F.min("below").alias("_a"), F.max("below").alias("_b"),
                                        F.max("is_lo").alias("_lo"))
    bad = (F.col("_a") != F.col("_b")) | (F.col("_a").isNotNull() & F.col("_lo"))
    return per_node.where(bad).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         max_rounds: int = MAX_ROUNDS, written: bool = False, folder: str | None = None) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has one column ``node`` (duplicates allowed); ``edges`` has
    ``src`` and ``dst`` and is taken as undirected. ``written`` says that it is
    read from a written table, so that it needs no copy of its own. The result reads a table in
    ``folder``, a fresh one by default. Returns ``node, component`` with one row per distinct node.
    """
    spark = nodes.sparkSession
    run = folder or new_run_folder(spark, "connected_components")
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    if not written:
        current = _saved(current.distinct(), f"{run}/round-0")
    for i in range(1, max_rounds + 1):
        current = _saved(_small_star(_large_star(current, f"{run}/lowest-{i}")), f"{run}/round-{i}")
        remove_own_folder(spark, f"{run}/lowest-{i}")
        if i > 1 or not written:
            remove_own_folder(spark, f"{run}/round-{i - 1}")
        if _is_forest_of_stars(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centre = current.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("c")) \
        .groupBy("node").agg(F.min("c").alias("c"))
    distinct_nodes = nodes.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    return distinct_nodes.join(centre, "node", "left") \
        .select("node", F.coalesce("c", "node").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing each component."""
    components = _saved(components, new_run_folder(components.sparkSession, "components"))
    sizes = _own_table(components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
                       .withColumn("_n", F.col("size")))
    return _join_groups(components, sizes, "component").select("node", "component", "size")


def _peel(links: DataFrame, left: str, right: str, least: int, steps: int) -> DataFrame:
    """Remove links of nodes with fewer than ``least`` links, ``steps`` times on each side.

    Nodes that begin with very many links keep them here, so that their links are
    never gathered in one task. If nothing is removed, all nodes have enough links.
    """
    found = links
    for side in (left, right):
        busy = links.groupBy(side).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= max(LARGE_GROUP, least))
        found = found.join(F.broadcast(busy.select(side, F.lit(True).alias(f"_busy_{side}"))), side, "left")
    for side, other in ((left, right), (right, left)) * steps:
        busy = F.col(f"_busy_{side}").isNotNull()
        part = F.when(busy, F.pmod(F.xxhash64(other), F.lit(1000)))
        found = found.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(side, part))) \
            .where(busy | (F.col("_n") >= least))
    return found.select(left, right)


def bipartite_cores(links: DataFrame, left: str, right: str) -> DataFrame:
    """The cores of a graph of distinct links, as its links with a ``level``.

    The core of level k is the largest part of the graph in which every node has
    at least k links. A link has a row for each core that it is in; cores equal to
    a higher one are left out. A node's core number is thus its highest level. Each core is
    peeled from the one before, so the links that are read become fewer. ``links``
    should be a written table.
    """
    spark = links.sparkSession
    run = new_run_folder(spark, "bipartite_cores")
    current, rows, step = links, links.count(), 0
    while rows:
        # All nodes have as many links as the weakest, so this is the core of that level.
        level = min(current.groupBy(side).count().agg(F.min("count")).first()[0] for side in (left, right))
        current.write.parquet(f"{run}/cores/level={level}")
        before, steps = None, 1
        while rows and rows != before:
            step += 1
            before = rows
            current = _saved(_peel(current, left, right, level + 1, steps), f"{run}/step-{step}")
            rows = current.count()
            remove_own_folder(spark, f"{run}/step-{step - 1}")
            # Few links fall at a time in the end, and then a job's fixed cost is most of it.
            steps = 1 if rows < 0.9 * before else PEEL_STEPS
    if not step:
        return links.withColumn("level", F.lit(0).cast("bigint"))
    return spark.read.schema(T.StructType([*links.schema.fields, T.StructField("level", T.LongType())])).parquet(f"{run}/cores")
