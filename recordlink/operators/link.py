"""Joins that link tables and documents.

All joins are equi-joins, so NULL keys never match and repeated keys multiply
rows (bag semantics). No side is broadcast by hand: adaptive query execution
turns a join into a broadcast only when the measured size of a side is under
``spark.sql.autoBroadcastJoinThreshold``, and splits skewed partitions (one
enriched contact or one generic handle can hold a large share of the rows)
when ``spark.sql.adaptive.skewJoin.enabled`` is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ..functions.names import name_key


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every top-level column at once.

    Renaming all columns in one ``toDF`` keeps ``id`` and ``sp_id`` under the
    prefix ``sp_`` distinct (``sp_id``, ``sp_sp_id``); renaming one column at a
    time would collide.
    """
    return df.toDF(*[prefix + c for c in df.columns])


def name_match(left: Column, right: Column, ignore_case: bool = False) -> Column:
    """Join condition on user names, exact or ignoring case."""
    if ignore_case:
        return name_key(left) == name_key(right)
    return left == right


def link(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
         how: str = "inner", ignore_case: bool = False) -> DataFrame:
    """Join ``left`` to ``right`` on one key column each, optionally ignoring case."""
    cond = name_match(left[left_on], right[right_on], ignore_case)
    return left.join(right, cond, how)


def bridge_rows(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mapping rows to bridge rows by enriched contact, then to social profiles.

    Columns come back prefixed ``becm_``, ``ecsp_`` and ``sp_`` so no name is
    ambiguous. The social-profile join is done first: it is one-to-one and
    shrinks the bridge side before it meets the skewed mapping side.
    """
    m = prefix_columns(mapping, "becm_")
    b = prefix_columns(bridge, "ecsp_")
    p = prefix_columns(profiles, "sp_")
    bp = b.join(p, b["ecsp_social_profile_id"] == p["sp_id"], "inner")
    joined = m.join(bp, m["becm_enriched_contact_id"] == bp["ecsp_enriched_contact_id"], "inner")
    return joined.select(*m.columns, *b.columns, *p.columns)
