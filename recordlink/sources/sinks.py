"""Sinks: table writes, staging appends and publishing through a durable copy.

A result computed from a table cannot be written over that same table
directly: the overwrite deletes the input before the lazy plan has read it.
``publish`` therefore writes the whole result to a staging copy first, then
replaces the target from that copy. The staging copy is kept (and named in
the error) if the final write fails, so nothing is lost; the final replace is
not atomic, and concurrent writers to one target are not supported. After a
stop at any point, ``finish_publish`` replaces the target from a complete copy,
and an incomplete copy means that the target was not touched yet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import committed, exists, mark
from .tables import read_jdbc_table


class PublishError(RuntimeError):
    """The final write failed; ``staging`` names the intact staging copy."""

    def __init__(self, message: str, staging: str):
        super().__init__(f"{message}; the staged result is kept at {staging}")
        self.staging = staging


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached through Spark's JDBC source.

    ``slices`` has the options of ``read_jdbc_table`` that split a read over
    tasks: ``partition_column``, ``lower_bound``, ``upper_bound`` and
    ``num_partitions``. Without them one task reads the whole table. Bounds may
    be out of date, since the outer slices have no end.
    """

    url: str
    table: str
    properties: dict
    slices: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_jdbc_table(spark, self.url, self.table, properties=self.properties, **self.slices)

    def replace(self, df: DataFrame) -> None:
        # truncate keeps the table definition (types, constraints, grants).
        props = {**self.properties, "truncate": "true"}
        df.write.mode("overwrite").jdbc(self.url, self.table, properties=props)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").jdbc(self.url, self.table, properties=self.properties)


@dataclass(frozen=True)
class ParquetTarget:
    """A Parquet table stored as one folder."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class BucketedTarget:
    """A Parquet table in hash buckets of ``column``, of which only some are read or replaced.

    An update by that column touches the buckets of its keys, so the bytes that
    it reads and writes follow the number of keys, not the size of the table.
    """

    path: str
    column: str
    buckets: int = 64

    @property
    def _folder(self) -> str:
        return f"{self.column}_bucket"

    def bucket(self, key: Column) -> Column:
        """The bucket that rows with this key are in."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Buckets of the first column of ``keys``; at most as many as the table has."""
        return sorted(r[0] for r in keys.select(self.bucket(F.col(keys.columns[0]))).distinct().collect())

    def read(self, spark: SparkSession, only: list[int] | None = None) -> DataFrame:
        """The whole table, or the buckets ``only``."""
        rows = spark.read.parquet(self.path)
        return (rows if only is None else rows.where(F.col(self._folder).isin(only))).drop(self._folder)

    def replace(self, df: DataFrame) -> None:
        """Replace the buckets that occur in ``df``, which must have all of their rows; others stay."""
        df.withColumn(self._folder, self.bucket(F.col(self.column))).hint("rebalance", self._folder) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(self._folder).parquet(self.path)
        mark(df.sparkSession, f"{self.path}/_SUCCESS")  # Spark leaves none in this mode


def append_rows(df: DataFrame, target: ParquetTarget | JdbcTarget) -> None:
    """Append rows, creating the table when it does not exist yet."""
    target.append(df)


def stage(df: DataFrame, staging: str) -> DataFrame:
    """Write ``df`` in full to ``staging`` and return the staged copy.

    The returned frame reads the files, so later steps no longer depend on
    the inputs of ``df`` (which may be the very table about to be replaced).
    """
    df.write.mode("overwrite").parquet(staging)
    return df.sparkSession.read.parquet(staging)


_PUBLISHED = "_published"
#: A folder name may have 255 bytes, and one character may take up to four.
_FOLDER_CHARS = 50


def finish_publish(spark: SparkSession, target: ParquetTarget | JdbcTarget | BucketedTarget, staging: str) -> bool:
    """Complete a publish that stopped while it replaced ``target``.

    Returns False, without touching the target, when ``staging`` holds no
    complete copy or its copy was published. Call it before reading a target
    that an earlier attempt may have left damaged.
    """
    if not committed(spark, staging) or exists(spark, f"{staging}/{_PUBLISHED}"):
        return False
    target.replace(spark.read.parquet(staging))
    mark(spark, f"{staging}/{_PUBLISHED}")
    return True


def publish(df: DataFrame, target: ParquetTarget | JdbcTarget | BucketedTarget, staging: str) -> DataFrame:
    """Replace ``target`` with ``df`` through the staging folder ``staging``.

    The result is fully materialised in staging before the target is touched,
    so ``df`` may be computed from the target itself. Returns the target as
    read back after the write.
    """
    staged = stage(df, staging)
    try:
        target.replace(staged)
    except Exception as exc:  # the staged copy stays for a retry or a manual load
        raise PublishError(f"replacing {target} failed: {exc}", staging) from exc
    mark(df.sparkSession, f"{staging}/{_PUBLISHED}")
    return target.read(df.sparkSession)


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite a Parquet folder partitioned by ``column`` and read it back.

    Rows are first rebalanced on ``column``: adaptive execution groups each
    value's rows into few tasks, merging small values and splitting a value
    that holds a large share of the rows, so every folder gets a few files
    of reasonable size instead of one small file per task.

    The folders are named ``<column>_folder=`` and the start of the value, and
    the files keep the whole column. An empty or a very long value therefore
    reads back as it was, which a folder name alone cannot give. NULL and
    empty values share Spark's default partition.
    """
    folder = f"{column}_folder"
    df.withColumn(folder, F.left(F.col(column), F.lit(_FOLDER_CHARS))).hint("rebalance", folder) \
        .write.mode("overwrite").partitionBy(folder).parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(folder, T.StringType())])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)
