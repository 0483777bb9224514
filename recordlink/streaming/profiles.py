"""What the change feed says about the life of each document: bursts of changes, and profiles that went stale.

Both are tables derived from a document's events, which a late event may change
in the middle. Each micro-batch therefore derives them anew for the documents it
touched (``changes.per_document``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..workspace import new_run_folder
from .changes import current_events, feed_of_tables, per_document

DAY_MICROS = 24 * 3_600_000_000
BURST_GAP_MICROS = DAY_MICROS
STALE_MICROS = 90 * DAY_MICROS


def _in_order() -> WindowSpec:
    """A document's events by event time."""
    return Window.partitionBy("doc_id").orderBy("cluster_time", "resume_token")


def running_states(events: DataFrame) -> DataFrame:
    """Each event with its document's state after it: ``present``, ``userName`` and ``location``.

    Insert and replace set both fields, an update only its non-NULL ones, and a
    delete clears them.
    """
    op = F.col("op")
    resets = op.isin("insert", "replace", "delete")

    def latest(column: str) -> Column:
        value = F.struct(F.when(op != "delete", F.col(column)).alias("v"))
        return F.last(F.when(resets | F.col(column).isNotNull(), value), ignorenulls=True).over(_in_order())["v"]

    return events.select("doc_id", "cluster_time", "resume_token", (op != "delete").alias("present"),
                         latest("userName").alias("userName"), latest("location").alias("location"))


def change_bursts(events: DataFrame, gap_micros: int = BURST_GAP_MICROS) -> DataFrame:
    """One row per burst of each document: events at most ``gap_micros`` apart, and the state after the last."""
    micros = F.unix_micros("cluster_time")
    starts = F.coalesce(micros - F.lag(micros).over(_in_order()) > gap_micros, F.lit(True))
    last = F.max(F.struct("cluster_time", "resume_token", "present", "userName", "location")).alias("last")
    return running_states(events).withColumn("starts", starts.cast("int")) \
        .withColumn("burst", F.sum("starts").over(_in_order())).groupBy("doc_id", "burst") \
        .agg(F.min("cluster_time").alias("first_change"), F.count(F.lit(1)).alias("changes"), last) \
        .select("doc_id", "first_change", F.col("last.cluster_time").alias("last_change"), "changes", "last.userName",
                "last.location", "last.present")


def change_burst_summary(feed: DataFrame, work: str) -> DataFrame:
    """Bursts of changes of all documents, so that whoever follows the collection updates once per burst."""
    return per_document(feed, work, change_bursts,
                        "doc_id string, first_change timestamp, last_change timestamp, changes long, "
                        "userName string, location string, present boolean")


def change_burst_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return change_burst_summary(feed_of_tables(spark, root), new_run_folder(spark, "change_burst_summary"))


def silences(events: DataFrame, stale_micros: int = STALE_MICROS) -> DataFrame:
    """Events after which their document did not change for ``stale_micros``, or not at all; deletes aside."""
    micros = F.unix_micros("cluster_time")
    quiet = F.coalesce(F.lead(micros).over(_in_order()) - micros >= stale_micros, F.lit(True))
    return running_states(events).withColumn("quiet", quiet).where("quiet AND present").select(
        "doc_id", "userName", F.col("cluster_time").alias("last_change"),
        F.timestamp_micros(micros + stale_micros).alias("stale_at"))


def stale_profile_alerts(feed: DataFrame, work: str) -> DataFrame:
    """Documents that went 90 days without a change, by the time of the feed's latest event and not by the clock."""
    found = per_document(feed, work, silences,
                         "doc_id string, userName string, last_change timestamp, stale_at timestamp")
    now = current_events(feed.sparkSession, work).agg(F.max("cluster_time").alias("_now"))
    return found.join(F.broadcast(now), F.col("stale_at") <= F.col("_now")).drop("_now")


def stale_profile_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_profile_alerts(feed_of_tables(spark, root), new_run_folder(spark, "stale_profile_alerts"))
