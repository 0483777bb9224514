"""Order within large groups, and the state of things at a given time.

A window over a whole group sorts it in one task, and one key may hold a third
of all rows. These operators split every group into hours first: a window sorts
one hour of a group, and a second one runs over the hours, whose number depends
on the time covered and not on the rows. Only an hour of a group is a task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def _hour(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(_HOUR_MICROS))


def number_in_order(df: DataFrame, keys: Sequence[str], micros: str, ties: Sequence[str],
                    position: str, size: str | None = None) -> DataFrame:
    """Add ``position``: how many rows with the same ``keys`` come before, by ``micros`` and then ``ties``.

    ``size`` names a column for the number of rows with the same keys. No key and
    no time may be NULL. ``df`` is read twice, so it should be a written table.
    """
    hours = df.withColumn("_hour", _hour(micros))
    counts = hours.groupBy(*keys, "_hour").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_hour", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(whole).alias("_size"))
    place = F.row_number().over(Window.partitionBy(*keys, "_hour").orderBy(micros, *ties)) - 1
    extra = [F.col("_size").alias(size)] if size else []
    return hours.withColumn("_place", place).join(counts, [*keys, "_hour"]) \
        .select(*df.columns, (F.col("_before") + F.col("_place")).alias(position), *extra)


def latest_before(rows: DataFrame, events: DataFrame, key: str, micros: str, order: str, state: str) -> DataFrame:
    """Add ``state`` to each row: that of the latest event with its ``key``, at its time or before.

    Both frames have ``key`` and ``micros``. Of events at the same time, the one
    with the largest ``order`` counts. Rows without a time, or without an earlier
    event, get NULL. Both frames are read twice, so they should be written tables.
    """
    value = F.struct(F.col(micros).alias("t"), F.col(order).alias("o"), F.col(state).alias("state"))
    nothing = F.lit(None)
    happened = events.select(F.col(key), F.col(micros), value.alias("_event"), F.lit(False).alias("_asks"))
    asked = rows.select(F.col(key), F.col(micros), F.struct(*rows.columns).alias("_row"), F.lit(True).alias("_asks"))
    both = happened.unionByName(asked, allowMissingColumns=True).withColumn("_hour", _hour(micros))
    in_hour = Window.partitionBy(key, "_hour").orderBy(micros, "_asks", F.col("_event.o"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.where(F.col(micros).isNotNull()).groupBy(key, "_hour").agg(F.max("_event").alias("_last")) \
        .select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    known = both.where(F.col(micros).isNotNull()) \
        .withColumn("_event", F.last("_event", ignorenulls=True).over(in_hour)).where("_asks") \
        .join(hours, [key, "_hour"]) \
        .select("_row.*", F.coalesce("_event", "_earlier")["state"].alias(state))
    return known.unionByName(rows.where(F.col(micros).isNull() | F.col(key).isNull())
                             .withColumn(state, nothing.cast(events.schema[state].dataType)))


def _nodes(first: str, past: str, levels: str) -> Column:
    """The largest aligned blocks of 1, 2, 4, ... positions that together cover ``first`` to ``past - 1``."""
    return F.expr(f"""flatten(transform(sequence(0, {levels}), level -> transform(
        array_distinct(array_compact(array(
            IF(shiftright({first} + shiftleft(1L, level) - 1, level) < shiftright({past}, level)
               AND shiftright({first} + shiftleft(1L, level) - 1, level) % 2 = 1,
               shiftright({first} + shiftleft(1L, level) - 1, level), NULL),
            IF(shiftright({first} + shiftleft(1L, level) - 1, level) < shiftright({past}, level)
               AND shiftright({past}, level) % 2 = 1, shiftright({past}, level) - 1, NULL)))),
        block -> struct(level, block))))""")


def least_at_each_position(spans: DataFrame, positions: DataFrame, key: str, value: str) -> DataFrame:
    """For each position of a key, the least ``value`` among the spans that cover it.

    ``spans`` has ``key``, ``first``, ``past``, ``size`` and ``value``;
    ``positions`` has ``key``, ``position`` and ``size``, the number of positions
    of that key. Spans are cut into aligned blocks, as in a segment tree, so a
    span and a position meet in a number of blocks that grows with the logarithm
    of ``size``, and never one by one. Positions that no span covers are left out.
    """
    levels = "length(bin(size))"
    blocks = spans.select(key, value, F.explode(_nodes("first", "past", levels)).alias("_at")) \
        .groupBy(key, "_at").agg(F.min(value).alias(value))
    asked = positions.select(key, "position", F.explode(F.expr(
        f"transform(sequence(0, {levels}), level -> struct(level, shiftright(position, level) AS block))")).alias("_at"))
    return asked.join(blocks, [key, "_at"]).groupBy(key, "position").agg(F.min(value).alias(value))
