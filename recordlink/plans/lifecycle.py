"""Compare the bridge table with the document collection over time.

Which rows only one side has, which locations deleted documents left behind,
and which locations a bridge row had after each change event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.location import ELEMENT_FIELDS, LOCATION_COLUMNS, parse_location_array
from ..operators.timeline import latest_before, least_at_each_position, number_in_order
from ..operators.update import first_per_key
from ..sources.sinks import JdbcTarget, ParquetTarget, finish_publish, publish, stage
from ..sources.tables import Catalog
from ..streaming.changes import document_fold, later_events, merge_collection
from ..streaming.profiles import running_states
from ..workspace import new_run_folder
from .documents import document_latest_version


def first_location(location: str) -> Column:
    """The first location element of a text as a struct of the bridge's location columns, or NULL."""
    parsed = parse_location_array(location)
    first = F.get(parsed, F.lit(0))
    return F.when(F.size(parsed) > 0, F.struct(*[first.getField(key).alias(name) for name, key in ELEMENT_FIELDS]))


def _same_location(before: str, after: str) -> Column:
    """Whether two sets of location columns, given by their prefixes, are equal, NULL equal to NULL."""
    same = F.lit(True)
    for c in LOCATION_COLUMNS:
        same = same & F.col(f"{before}{c}").eqNullSafe(F.col(f"{after}{c}"))
    return same


def bridge_collection_reconciliation(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Pair bridge rows and current documents by the documents' legacy ``id``.

    ``presence`` is ``both``, ``table_only`` or ``collection_only``. For pairs,
    ``same_name`` and ``same_location`` tell whether the exact user name and the
    document's first location agree with the bridge row, NULL equal to NULL.
    """
    current = stage(document_latest_version(docs).select(
        F.col("_id").alias("doc_id"), F.col("id").alias("_legacy"), "userName", "location"),
        new_run_folder(docs.sparkSession, "bridge_collection_reconciliation"))
    b = bridge.select(F.col("id").alias("bridge_id"), "social_profile_user_name", *LOCATION_COLUMNS)
    linked = F.col("bridge_id") == F.col("_legacy")
    unknown = F.lit(None).cast("boolean")
    pairs = b.join(current, linked).withColumn("_first", first_location("location")) \
        .select("*", *[F.col("_first").getField(c).alias(f"_first_{c}") for c in LOCATION_COLUMNS]) \
        .select("bridge_id", "doc_id", F.lit("both").alias("presence"),
                F.col("social_profile_user_name").eqNullSafe(F.col("userName")).alias("same_name"),
                _same_location("", "_first_").alias("same_location"))
    table_only = b.join(current.select("_legacy"), linked, "left_anti").select(
        "bridge_id", F.lit(None).cast("string").alias("doc_id"), F.lit("table_only").alias("presence"),
        unknown.alias("same_name"), unknown.alias("same_location"))
    collection_only = current.join(b.select("bridge_id"), linked, "left_anti").select(
        F.lit(None).cast("bigint").alias("bridge_id"), "doc_id", F.lit("collection_only").alias("presence"),
        unknown.alias("same_name"), unknown.alias("same_location"))
    return pairs.unionByName(table_only).unionByName(collection_only)


def bridge_collection_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return bridge_collection_reconciliation(cat.contact_social_profile(), cat.contact_profiles())


# --- deleted documents ------------------------------------------------------------

def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per ``resume_token``, from its earliest delivery."""
    values = ["cluster_time", "op", "doc_id", "userName", "location"]
    return first_per_key(changes, ["resume_token"], [F.col("received_at")], values)


def orphaned_names(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """User names (``name``) that a deleted document had and no present document has.

    Change events apply to the collection as in ``apply_changes_to_collection``,
    but to a document of unknown age all of them do.
    """
    run = new_run_folder(docs.sparkSession, "orphaned_names")
    events = stage(distinct_events(changes), f"{run}/events")
    snapshot = document_latest_version(docs) \
        .withColumn("updatedAt", F.coalesce("updatedAt", F.lit("0001-01-01").cast("timestamp")))
    snapshot = stage(snapshot, f"{run}/snapshot")
    present = stage(merge_collection(snapshot, document_fold(later_events(events, snapshot)))
                    .select(F.col("_id").alias("present_id"), F.col("userName").alias("present_name")), f"{run}/present")
    had = docs.select(F.col("_id").alias("doc_id"), F.col("userName").alias("name")) \
        .unionByName(events.select("doc_id", F.col("userName").alias("name"))).where("name IS NOT NULL").distinct()
    return had.join(present, F.col("doc_id") == F.col("present_id"), "left_anti") \
        .join(present, F.col("name") == F.col("present_name"), "left_anti").select("name").distinct()


def erase_deleted_profiles(bridge: DataFrame, docs: DataFrame, changes: DataFrame,
                           target: ParquetTarget | JdbcTarget, run_folder: str) -> DataFrame:
    """Clear the locations that deleted documents left in the bridge table.

    Publishes the cleared table to ``target``, which may be the table that
    ``bridge`` reads, and logs to ``run_folder/erased`` which columns of which
    rows were cleared, without the erased values. Returns every bridge row with
    ``erased``. A second run on the result erases nothing.
    """
    spark = bridge.sparkSession
    finish_publish(spark, target, f"{run_folder}/publish")
    names = stage(orphaned_names(docs, changes), f"{run_folder}/orphaned_names")
    orphaned = F.col("name").isNotNull()
    cleared = F.array_compact(F.array(*[F.when(orphaned & F.col(c).isNotNull(), F.lit(c)) for c in LOCATION_COLUMNS]))
    values = {c: F.when(~orphaned, F.col(c)).alias(c) for c in LOCATION_COLUMNS}
    rows = stage(bridge.join(names, F.col("social_profile_user_name") == F.col("name"), "left")
                 .select(*[values.get(c, F.col(c)) for c in bridge.columns], cleared.alias("_cleared")),
                 f"{run_folder}/rows")
    rows.where(F.size("_cleared") > 0).select("id", F.col("_cleared").alias("cleared_columns"),
                                              F.current_timestamp().alias("erased_at")) \
        .write.mode("overwrite").parquet(f"{run_folder}/erased")
    publish(rows.drop("_cleared"), target, f"{run_folder}/publish")
    return spark.read.parquet(f"{run_folder}/rows").select(
        "id", "social_profile_user_name", *LOCATION_COLUMNS, (F.size("_cleared") > 0).alias("erased"))


def deleted_profile_erasure_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cleared bridge table and the log to ``out_dir``."""
    cat = Catalog(spark, root)
    out = out_dir or new_run_folder(spark, "deleted_profile_erasure")
    return erase_deleted_profiles(cat.contact_social_profile(), cat.contact_profiles(), cat.profile_changes(),
                                  ParquetTarget(f"{out}/contact_social_profile"), out)


# --- location history ---------------------------------------------------------------

_STATE = f"struct<{','.join(f'{c}:string' for c in LOCATION_COLUMNS)}>"


def name_locations(events: DataFrame) -> DataFrame:
    """What each event does to the locations under a user name.

    Columns: ``name``, ``cluster_time``, ``resume_token``, ``doc_id`` and
    ``location``, the document's first location element from then on, or NULL if
    it no longer gives this name one. An event that renames a document has a
    row for either name.
    """
    before = Window.partitionBy("doc_id").orderBy("cluster_time", "resume_token")
    states = running_states(events).withColumnsRenamed({"userName": "name", "location": "text"})
    states = states.withColumn("left", F.lag(F.when(F.col("present"), F.col("name"))).over(before)) \
        .withColumn("name", F.when(F.col("present"), F.col("name"))) \
        .withColumn("location", F.when(F.col("present"), first_location("text")))
    gone = F.when(F.col("left").isNotNull() & ~F.col("left").eqNullSafe(F.col("name")),
                  F.struct(F.col("left").alias("name"), F.lit(None).cast(_STATE).alias("location")))
    now = F.when(F.col("name").isNotNull(), F.struct("name", F.col("location").cast(_STATE).alias("location")))
    return states.select("cluster_time", "resume_token", "doc_id", F.explode(F.array_compact(F.array(gone, now)))
                         .alias("s")).select("s.name", "cluster_time", "resume_token", "doc_id", "s.location")


def winner_changes(locations: DataFrame, run: str) -> DataFrame:
    """Per name, each event that changes its winning location: ``old`` and ``new``, NULL for none.

    The winner comes from the document changed last, then the one with the
    smallest id. A document's location holds from one event to the document's
    next one under that name. Events are numbered per name, so each winner is
    found among the spans that cover its event, and no task follows a whole name.
    """
    events = stage(locations.select("name", F.unix_micros("cluster_time").alias("micros"), "resume_token", "doc_id",
                                    "location"), f"{run}/locations")
    events = stage(number_in_order(events, ["name"], "micros", ["resume_token"], "position", "size"), f"{run}/numbered")
    next_event = F.lead("position").over(Window.partitionBy("name", "doc_id").orderBy("position"))
    spans = events.withColumn("past", F.coalesce(next_event, F.col("size"))).where("location IS NOT NULL") \
        .select("name", F.col("position").alias("first"), "past", "size",
                F.struct((-F.col("micros")).alias("latest"), "doc_id", "location").alias("winner"))
    winners = stage(least_at_each_position(spans, events, "name", "winner")
                    .select("name", "position", "winner.location"), f"{run}/winners")
    before = winners.select("name", (F.col("position") + 1).alias("position"), F.col("location").alias("old"))
    return events.drop("location").join(winners.withColumnRenamed("location", "new"), ["name", "position"], "left") \
        .join(before, ["name", "position"], "left").where(~F.col("old").eqNullSafe(F.col("new"))) \
        .select("name", "micros", "resume_token", "old", "new")


def bridge_location_history(bridge: DataFrame, changes: DataFrame) -> DataFrame:
    """Per bridge row, every change of its location that the change feed caused.

    After each event a row has the winning location of its exact user name
    among the documents then present, or its original values without one.
    """
    run = new_run_folder(bridge.sparkSession, "bridge_location_history")
    names = bridge.select(F.col("social_profile_user_name").alias("name")).where("name IS NOT NULL").distinct()
    changed = stage(winner_changes(name_locations(distinct_events(changes)).join(names, "name", "left_semi"), run),
                    f"{run}/changes")

    def values(side: str) -> list[Column]:
        return [F.when(F.col(side).isNotNull(), F.col(side).getField(c)).otherwise(F.col(c)).alias(f"{side}_{c}")
                for c in LOCATION_COLUMNS]

    rows = stage(bridge.join(changed, F.col("social_profile_user_name") == F.col("name"))
                 .select("id", "micros", "resume_token", *values("old"), *values("new"))
                 .where(~_same_location("old_", "new_")), f"{run}/rows")
    return number_in_order(rows, ["id"], "micros", ["resume_token"], "position").select(
        "id", (F.col("position") + 1).alias("change_no"), "resume_token",
        F.timestamp_micros("micros").alias("changed_at"),
        *[f"{side}_{c}" for c in LOCATION_COLUMNS for side in ("old", "new")])


def location_at_mapping_time(mapping: DataFrame, bridge: DataFrame, changes: DataFrame) -> DataFrame:
    """The location that each mapping row's contact had when the mapping was created.

    One row per mapping row and bridge row of its enriched contact:
    ``mapping_id``, ``bridge_id``, the bridge row's location at ``created_at``,
    and ``change_no``, the change in its history that set it (0: none yet, so
    the row's own values). Without a ``created_at`` all of these are NULL. A
    mapping row whose contact has no bridge row has one row of NULLs.
    """
    run = new_run_folder(bridge.sparkSession, "location_at_mapping_time")
    history = stage(bridge_location_history(bridge, changes).select(
        F.col("id").alias("bridge_id"), F.unix_micros("changed_at").alias("micros"), "change_no",
        F.struct(F.col("change_no"), *[F.col(f"new_{c}").alias(c) for c in LOCATION_COLUMNS]).alias("then")),
        f"{run}/history")
    own = F.struct(F.lit(0).cast("bigint").alias("change_no"), *LOCATION_COLUMNS)
    rows = bridge.select(F.col("id").alias("bridge_id"), "enriched_contact_id", own.alias("own"))
    pairs = stage(mapping.select(F.col("id").alias("mapping_id"), "enriched_contact_id",
                                 F.unix_micros("created_at").alias("micros"))
                  .join(rows, "enriched_contact_id", "left").drop("enriched_contact_id"), f"{run}/pairs")
    state = F.when(F.col("micros").isNotNull(), F.coalesce("then", "own"))
    return latest_before(pairs, history, "bridge_id", "micros", "change_no", "then") \
        .withColumn("state", state).select("mapping_id", "bridge_id", "state.*")


def location_at_mapping_time_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return location_at_mapping_time(cat.contact_mapping(), cat.contact_social_profile(), cat.profile_changes())


def bridge_location_history_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return bridge_location_history(cat.contact_social_profile(), cat.profile_changes())
