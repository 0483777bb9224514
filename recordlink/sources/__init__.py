"""Sources and sinks: declared schemas, table and collection readers, publishing."""

from . import schemas
from .sinks import (
    BucketedTarget, JdbcTarget, ParquetTarget, PublishError, append_rows, publish, stage, write_partitioned)
from .tables import Catalog, read_documents, read_jdbc_table, read_table, slice_predicates

__all__ = [
    "schemas", "Catalog", "read_documents", "read_jdbc_table", "read_table", "slice_predicates",
    "JdbcTarget", "ParquetTarget", "PublishError", "append_rows", "publish", "stage",
    "write_partitioned",
]
