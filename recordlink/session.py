"""Recommended Spark settings for the jobs.

The jobs run on whatever session the caller builds; these settings are what
they are designed for on a large cluster:

* Adaptive execution re-plans joins from measured sizes: it broadcasts a side
  only when its measured size is under the adaptive threshold, splits skewed
  partitions (one enriched contact or generic handle can hold a third of the
  rows), and coalesces small shuffle partitions.
* Broadcasts chosen from estimated sizes before running are switched off, so
  no side is broadcast on a guess.
* Shuffle partitions are sized from the bytes of the largest shuffle input
  (``shuffle_partitions_for``), so a partition fits in executor memory
  without spilling at any scale; adaptive execution starts from that many
  partitions and coalesces small ones towards the advisory size rather than
  towards the most parallel layout, so a busy cluster does not run many
  tiny tasks.
* Time zone UTC, so dates and hours derived from timestamps mean UTC.
* Streaming state in RocksDB, so de-duplication and fold state can outgrow
  executor memory; with changelog checkpointing each micro-batch uploads
  only the changes to its state instead of a full snapshot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Shuffle partitions that hold about ``partition_bytes`` each of ``shuffle_bytes``."""
    return max(minimum, -(-shuffle_bytes // partition_bytes))


def recommended(builder: SparkSession.Builder, shuffle_partitions: int | None = None,
                shuffle_bytes: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    Give ``shuffle_partitions`` directly, or ``shuffle_bytes`` (the size of
    the largest shuffle input, about the largest table read) to derive it.
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and shuffle_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(shuffle_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(shuffle_partitions))
    return builder


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which column names that differ by case are different names.

    Files written from it have to be read with ``spark.sql.caseSensitive`` on.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own
