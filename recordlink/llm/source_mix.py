"""Mixing sources to target weights by hash-threshold histograms.

Each source gets a budget of words. Documents have a fixed hash, and a source
takes those below a threshold. To find it without sorting, the words of each
source are summed by the leading bits of the hash. All buckets before the one
that crosses the budget are taken, and only the crossing bucket is divided
further by the next bits, until it holds a single document. What that document
would have filled goes to later ones that are short enough, in the same way. A
source that has to be repeated takes all its documents so many times, and the
thresholds decide on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import Run, read

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BROADCAST_SOURCES = 100_000
_BITS = 12
_LEVELS = 5
#: How often what a crossing document leaves open is filled from shorter ones.
_FILLS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Share out the sum of ``sizes`` by weight, none above ``most`` times its own size.

    What a full source cannot take is shared out again among the others.
    """
    total, found = float(sum(sizes.values())), {}
    open_sources = set(sizes)
    while open_sources:
        unit = total / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        if not full:
            return found | {s: unit * weights[s] for s in open_sources}
        for s in full:
            found[s] = float(most * sizes[s])
        total -= sum(found[s] for s in full)
        open_sources -= full
    return found


def _per_source(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with a row per source. It came from the driver, so its size is known when it is broadcast."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_SOURCES else df


def _crossings(rest: DataFrame, goals: dict[str | None, float]) -> dict[str | None, tuple[int, int, float]]:
    """Per source, the hash whose words cross its goal, those words, and what the hashes before it leave open.

    Sources whose words in ``rest`` do not reach the goal are left out.
    """
    spark, found = rest.sparkSession, {}
    for level in range(_LEVELS):
        shift = _BITS * (_LEVELS - 1 - level)
        wanted = _per_source(spark, [(s, float(g)) for s, g in goals.items()], "goal_source string, goal double")
        sums = rest.groupBy("source", F.shiftright("hash", shift).alias("bucket")) \
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        crossed = sums.withColumn("before", before) \
            .join(wanted, F.col("source").eqNullSafe(F.col("goal_source"))) \
            .where("before <= goal AND goal < before + words").collect()
        goals, divided = {}, []
        for row in crossed:
            left = row["goal"] - row["before"]
            if row["low"] == row["high"]:
                found[row["source"]] = (row["low"], row["words"], left)
            else:
                goals[row["source"]] = left
                divided.append((row["source"], row["bucket"]))
        if not divided:
            break
        inside = _per_source(spark, divided, "in_source string, in_bucket long")
        rest = rest.join(inside, F.col("source").eqNullSafe(F.col("in_source"))
                         & (F.shiftright("hash", shift) == F.col("in_bucket")), "left_semi")
    return found


def _sized(docs: DataFrame, *columns: str | Column) -> DataFrame:
    return docs.select(
        *columns, F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _BITS * _LEVELS).alias("hash"))


def _planned(docs: DataFrame, weights: tuple[float, ...], most: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source what to take."""
    spark = docs.sparkSession
    run = Run(spark, "mix_sources")
    sized = run.saved(_sized(docs, "doc_id"), "sized")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = budgets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, most)

    copies = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in names}
    goals = {s: target[s] - copies[s] * sizes[s] for s in names if sizes[s]}
    spans: dict[str | None, list[tuple[int, int, int]]] = {s: [] for s in names}
    after = {s: (-1, max(sizes.values(), default=0)) for s in goals}
    for last in [False] * (_FILLS - 1) + [True]:
        goals = {s: g for s, g in goals.items() if g >= 1}
        if not goals:
            break
        bounds = _per_source(spark, [(s, *after[s]) for s in goals], "of string, after long, most long")
        rest = sized.join(bounds, F.col("source").eqNullSafe(F.col("of"))) \
            .where("size > 0 AND hash > after AND size <= most").select("source", "hash", "size")
        crossings = _crossings(rest, goals)
        for s in list(goals):
            start, longest = after[s]
            if s not in crossings:  # all that is left fits
                spans[s].append((start, 2 ** (_BITS * _LEVELS), longest))
                del goals[s]
                continue
            at, words, left = crossings[s]
            spans[s].append((start, at if last and 2 * left > words else at - 1, longest))
            goals[s], after[s] = left, (at, int(left))

    return sized, _per_source(
        spark, [(s, sizes[s], target[s], copies[s], spans[s]) for s in names],
        "of string, source_size long, target double, whole long, spans array<struct<after:long,upto:long,most:long>>")


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row with its source's plan and add ``copies``, how often it is taken."""
    chosen = F.exists("spans", lambda x: (F.col("hash") > x["after"]) & (F.col("hash") <= x["upto"])
                      & (F.col("size") <= x["most"]))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("copies", F.col("whole") + chosen.cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Choose how often to take each document so that sources reach their weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code-point
    order, NULL last, have the ``weights``, which repeat. Together they get as
    many words as there are, none more than ``most`` times its own. Returns one
    row per input row: ``doc_id``, ``size`` (words of the text), ``source_size``,
    ``target`` (words wanted of its source), ``taken`` (words taken, repeats
    counted) and ``copies``.

    A NULL or empty text has size 0. The choice depends on ``doc_id`` alone, so
    reruns agree. A source misses its target by less than a short document,
    or by less than its shortest ones if it has only a few. Rows that share a ``doc_id`` are taken or left together.
    One number per source passes through the driver.
    """
    return _with_copies(*_planned(docs, weights, most)) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as ``mix_sources`` takes it."""
    _, plan = _planned(docs, weights, most)
    return _with_copies(_sized(docs, F.struct("*").alias("row")), plan).where("copies > 0") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents."""
    return mix_sources(read(spark, root, "documents"))
