"""Readers for relational tables and the document collection.

``Catalog`` names a folder (local, HDFS or object store) that holds one
Parquet dataset per table, ``<root>/<table>.parquet``; its readers apply the
declared schemas. ``read_jdbc_table`` reads the same tables straight from a
database in parallel slices, ``read_table`` picks between the two by the
source's form, and ``read_documents`` reads an exported or live document
collection with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


class Catalog:
    """Parquet tables under one root folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.ALL_SCHEMAS.get(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def contact_mapping(self) -> DataFrame:
        return self.read("contact_mapping")

    def contact_social_profile(self) -> DataFrame:
        return self.read("contact_social_profile")

    def social_profile(self) -> DataFrame:
        return self.read("social_profile")

    def auxiliary_profile(self) -> DataFrame:
        return self.read("auxiliary_profile")

    def contact_profiles(self) -> DataFrame:
        return read_documents(self.spark, self.path(schemas.COLLECTION), fmt="parquet")

    def profile_changes(self) -> DataFrame:
        return self.read(schemas.CHANGE_FEED)

    def partner_profiles(self) -> DataFrame:
        return self.read("partner_profiles")


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that split a table into ``slices`` ranges of ``column``.

    The first slice is open below and the last open above, and one extra slice
    takes the NULLs, so every row falls in exactly one slice whatever the
    bounds: values outside ``[lower, upper)`` are neither dropped nor repeated.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper < lower:
        raise ValueError("upper bound is below lower bound")
    quoted = f'"{column}"'
    step = max((upper - lower) // slices, 1)
    cuts = [lower + step * i for i in range(1, slices)]
    cuts = sorted({c for c in cuts if c < upper})
    if not cuts:
        return [f"{quoted} IS NOT NULL", f"{quoted} IS NULL"]
    preds = [f"{quoted} < {cuts[0]}"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{quoted} >= {lo} AND {quoted} < {hi}")
    preds.append(f"{quoted} >= {cuts[-1]}")
    preds.append(f"{quoted} IS NULL")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
    custom_schema: str | None = None,
) -> DataFrame:
    """Read a whole database table, in parallel slices when a column is given.

    Spark's own ``partitionColumn`` option folds NULLs into the first slice
    only; here each slice is an explicit predicate (``slice_predicates``) so
    the slicing is exact for NULLs and out-of-bound values as well. The fetch
    size bounds the rows each task pulls per round trip, and ``custom_schema``
    declares column types instead of trusting the database's mapping.
    """
    props = dict(properties or {})
    if fetch_size:
        props["fetchsize"] = str(fetch_size)
    if custom_schema:
        props["customSchema"] = custom_schema
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
    preds = slice_predicates(partition_column, lower_bound, upper_bound, num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "json",
    schema: T.StructType = schemas.CONTACT_PROFILES,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a document collection with a declared schema.

    ``fmt`` is ``json`` for JSON Lines exports, ``parquet`` for columnar
    exports, or a connector name such as ``mongodb`` (its connection options go
    in ``options``). Declaring ``location`` as a string makes the JSON reader
    return a document's native array or object as its JSON text, and a plain
    string unchanged; fields absent from the schema are dropped.
    """
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.load(path) if path is not None else reader.load()


def ddl(schema: T.StructType) -> str:
    """``name type, ...`` text of a flat schema, as the JDBC ``customSchema`` option takes it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def read_table(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> DataFrame:
    """Read a whole relational table with its declared schema, in parallel.

    ``source`` is a JDBC URL (``jdbc:...``) or a folder of Parquet datasets.
    A database table is read in slices of ``partition_column`` (exact for
    NULLs and out-of-bound values) with the declared column types passed as
    ``customSchema``; without a partition column one task reads it. A
    Parquet table is split by Spark's file splits
    (``spark.sql.files.maxPartitionBytes``), so the slicing options do not
    apply to it.
    """
    declared = schemas.ALL_SCHEMAS.get(table)
    if source.startswith("jdbc:"):
        return read_jdbc_table(
            spark, source, table, properties=properties, partition_column=partition_column,
            lower_bound=lower_bound, upper_bound=upper_bound, num_partitions=num_partitions,
            fetch_size=fetch_size, custom_schema=ddl(declared) if declared is not None else None)
    return Catalog(spark, source).read(table)
