"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..workspace import new_run_folder, remove_own_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet dataset ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


class Run:
    """One run's intermediate tables, written to the cluster's shared checkpoint folder.

    A written table is computed once, cuts the lineage, and is read back after
    the loss of an executor. It arrives at a later join through a plain
    exchange, whose large partitions adaptive execution can split.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step and no result reads."""
        for name in names:
            remove_own_folder(self.spark, f"{self.folder}/{name}")
