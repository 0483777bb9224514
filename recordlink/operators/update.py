"""Keyed updates expressed as joins.

Parquet tables cannot be updated in place, and a database ``UPDATE ... FROM``
runs outside Spark, so a keyed update is a left join of the target to a set
of updates that holds at most one row per key, followed by a per-column
choice between the new and the old value. A matched update always wins, NULL
values included: the match is tested with a marker column, never with
``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_update_matched"
_KEY = "_update_key"


class DuplicateUpdateKeyError(ValueError):
    """Raised when an update set has several rows for one key and no order."""


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: Sequence[str]) -> DataFrame:
    """The first row per key by ``order`` (ascending), as ``keys`` + ``values``.

    Computed as ``min(struct(order..., values...))`` in a hash aggregate, so
    each task pre-aggregates its rows before the shuffle and a key that holds
    a third of all rows still costs one small buffer per task, unlike a window
    that would sort the whole group in one task. Including the values in the
    struct makes the choice deterministic even when the order ties.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return best.select(*keys, *[F.col("_first").getField(v).alias(v) for v in values])


def descending(col: str | Column) -> Column:
    """Sort key that orders a timestamp latest first and NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(-F.unix_micros(c), F.lit(2**63 - 1))


def assert_unique_keys(updates: DataFrame, key: str) -> None:
    """Raise ``DuplicateUpdateKeyError`` when ``key`` repeats in ``updates``."""
    dup = updates.groupBy(key).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateUpdateKeyError(
            f"update set has several rows for key {dup[0][0]!r}; give an order to pick one")


def keyed_update(target: DataFrame, updates: DataFrame, target_key: str, update_key: str,
                 columns: Sequence[str], *, order: Sequence[Column] | None = None,
                 clear_missing: bool = False, check_unique: bool = True) -> DataFrame:
    """Set ``columns`` on target rows whose key matches an update; keep the rest.

    ``updates`` carries ``update_key`` plus the new values under the same
    column names. With ``order`` the first update per key wins; without it,
    several updates for one key raise (set ``check_unique=False`` when the
    caller already guarantees uniqueness). Unmatched update keys insert
    nothing, the row count and schema of the target are kept, and applying
    the same updates twice gives the same table. With ``clear_missing`` target
    rows whose non-NULL key has no update get NULL in ``columns``.
    """
    if order is not None:
        updates = first_per_key(updates.where(F.col(update_key).isNotNull()),
                                [update_key], order, list(columns))
    elif check_unique:
        assert_unique_keys(updates, update_key)
    u = updates.select(F.col(update_key).alias(_KEY),
                       *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias(_MATCHED))
    joined = target.join(u, target[target_key] == u[_KEY], "left")
    matched = F.col(_MATCHED).isNotNull()
    out = []
    for c in target.columns:
        if c in columns:
            if clear_missing:
                new = F.when(matched, F.col(f"_new_{c}")).when(
                    F.col(target_key).isNotNull(), F.lit(None).cast(target.schema[c].dataType)
                ).otherwise(target[c])
            else:
                new = F.when(matched, F.col(f"_new_{c}")).otherwise(target[c])
            out.append(new.alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)
