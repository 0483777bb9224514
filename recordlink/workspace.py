"""Where jobs keep durable intermediate data.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep staging
copies, run state and stream checkpoints in the shared folder the cluster
names in ``spark.checkpoint.dir``. The folder must be visible to every
executor (HDFS, an object store or a shared mount); a machine-local
temporary folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when no shared checkpoint folder is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    On a cluster the folder must be configured. A single-process ``local``
    session has no other machine to share with, so when nothing is set there
    a fresh folder under the system temporary folder is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="recordlink-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for the library's durable work data, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/recordlink"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; other errors, such as a refused access, are raised."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave one that exists."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(location, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
