"""Profiles of tables: row and column counts, column names, NULL counts, previews.

Profiles are returned as DataFrames rather than printed, so a caller can
show, store or compare them. Each profile is one aggregation pass; the column
count and names come from the schema and cost nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (all rows), ``column_count``, ``column_names``.

    Column names keep their case and order and are joined by ``", "``;
    nested columns count once. An empty table gives a row count of 0.
    """
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One profile row per named source, with the source name first."""
    frames = [profile(df).select(F.lit(name).alias("source"), "*") for name, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per top-level column: ``table_name, column_name, rows, nulls``.

    All counts come from a single aggregation over the table. An empty string,
    an empty list or a struct whose fields are NULL is not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}")
             for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ])).alias("_c")
    return counts.select(F.col("_rows"), per_column).select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("_c.nulls").cast("bigint").alias("nulls"),
    )


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order``: a repeatable preview, values whole."""
    return df.orderBy(*order).limit(n)
