"""Documents that were deleted and came back under a new id.

A bridge row names its document by id, so a profile that is deleted and created
again loses its link. The job pairs each delete with the document that took over
the user name, and gives the bridge row to restore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..operators.timeline import latest_before, number_in_order
from ..sources.sinks import stage
from ..sources.tables import Catalog
from ..workspace import new_run_folder
from .documents import document_latest_version
from .lifecycle import distinct_events

#: Distance of two positions on the timeline below, in microseconds: 10,000 events share an hour.
_STEP = 360_000


def recreated_profile_links(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per delete event, the first later insert of another document with the same user name.

    A deleted document's name is the last one that its earlier events gave, or
    else that of its version in ``docs``; names are compared without case.
    ``bridge_id`` is the legacy id of that version. Deletes without such an
    insert are left out. Order of arrival and redelivery do not matter.

    The events of a name are numbered, and their numbers serve as times that run
    backwards, so that the next insert is the latest one before. No task follows
    a whole name.
    """
    run = new_run_folder(docs.sparkSession, "recreated_profile_links")
    earlier = Window.partitionBy("doc_id").orderBy("cluster_time", "resume_token") \
        .rowsBetween(Window.unboundedPreceding, -1)
    named = distinct_events(changes).withColumn("known", F.last("userName", ignorenulls=True).over(earlier)) \
        .where("op IN ('insert', 'delete')")
    versions = document_latest_version(docs).select(F.col("_id").alias("doc_id"), F.col("id").alias("bridge_id"),
                                                    F.col("userName").alias("stored"))
    deleted = F.col("op") == "delete"
    name = F.when(deleted, F.coalesce("known", "stored")).otherwise(F.col("userName"))
    events = stage(named.join(versions, "doc_id", "left").withColumn("name", name_key(name)).where("name IS NOT NULL")
                   .select("name", "op", "doc_id", "resume_token", "bridge_id",
                           F.unix_micros("cluster_time").alias("micros")), f"{run}/events")
    events = stage(number_in_order(events, ["name"], "micros", ["resume_token"], "position"), f"{run}/numbered")

    found = F.struct("doc_id", "micros", "position").alias("next")
    inserts = stage(number_in_order(events.where(~deleted), ["name"], "position", [], "place")
                    .select("name", (-_STEP * F.col("position")).alias("at"), "position", "place", "doc_id", found),
                    f"{run}/inserts")
    # Inserts of another document than the insert before: the next of them is the next other document.
    before = inserts.select("name", (F.col("place") + 1).alias("place"), F.col("doc_id").alias("previous"))
    others = stage(inserts.join(before, ["name", "place"], "left").where(~F.col("doc_id").eqNullSafe(F.col("previous")))
                   .drop("place", "previous"), f"{run}/others")

    deletes = stage(events.where(deleted).select(
        "name", (-_STEP * F.col("position")).alias("at"), "resume_token", F.col("doc_id").alias("old_doc_id"),
        F.col("micros").alias("deleted"), "bridge_id"), f"{run}/deletes")
    first = stage(latest_before(deletes, inserts, "name", "at", "position", "next").where("next IS NOT NULL"),
                  f"{run}/first")
    itself = F.col("next.doc_id") == F.col("old_doc_id")
    again = stage(first.where(itself).withColumn("at", -_STEP * F.col("next.position") - 1).drop("next"), f"{run}/again")
    later = latest_before(again, others, "name", "at", "position", "next").where("next IS NOT NULL")
    return first.where(~itself).unionByName(later).select(
        F.col("resume_token").alias("delete_token"), "old_doc_id", F.timestamp_micros("deleted").alias("deleted_at"),
        F.col("next.doc_id").alias("new_doc_id"), F.timestamp_micros("next.micros").alias("created_at"), "bridge_id")


def recreated_profile_links_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return recreated_profile_links(cat.contact_profiles(), cat.profile_changes())
