"""Structured Streaming jobs over the collection's change feed.

The feed (``profile_changes``) carries one row per delivered change event:
``resume_token`` identifies the event, ``cluster_time`` is when it happened
and ``received_at`` when it arrived. Some events are delivered twice (the
second delivery arrives later) and some arrive hours after they happened.

Building blocks:

* ``read_change_feed`` reads feed files from a folder as a stream.
* ``first_deliveries`` keeps one row per event with its earliest arrival.
  It is a stateful aggregation keyed by token; every row is tagged with the
  micro-batch's timestamp (``current_timestamp()`` is fixed per batch and
  replayed unchanged after a restart), so a batch can tell tokens it sees
  for the first time from redeliveries of older ones.
* ``event_batches`` runs that de-duplication as a stream. Every micro-batch is
  written to an events table first, and then handed on: new events, and
  corrections. A correction is an event of which an earlier delivery turned up
  late, so that its values replace those known before. ``current_versions``
  drops what was made of a replaced version, and ``documents_touched`` names
  the documents of either version. Results therefore do not depend on how the
  feed was cut into batches.
* ``document_fold`` folds a document's events into its current state with
  order-independent aggregates (the latest event by ``cluster_time`` then
  token, the latest event that set each field), so late events take their
  place by event time whatever order they arrive in.
* Sinks written from ``foreachBatch`` put each micro-batch in its own
  ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
  replaces its own output and is never applied twice. Readers take the
  latest row per key across batches.
* What a job keeps per document is computed anew, from the events table, for
  the documents that a batch touched (``per_document``).

State for de-duplication is kept per token for as long as late events are
accepted; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.location import LOCATION_COLUMNS, location_elements
from ..operators.update import descending, first_per_key, keyed_update
from ..sources import schemas
from ..sources.sinks import BucketedTarget, ParquetTarget, finish_publish, publish, stage
from ..workspace import committed, exists, new_run_folder, remove_own_folder

HOUR_MICROS = 3_600_000_000
#: A pattern, so that a stream takes both one file and a folder of part files under this name.
FEED = "profile_changes.parque[t]"


# --- sources ----------------------------------------------------------------------

def read_change_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files in ``folder`` whose names match ``pattern``, as a stream.

    New files dropped into the folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds how many files one batch takes.
    """
    reader = spark.readStream.schema(schemas.PROFILE_CHANGES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def feed_of_tables(spark: SparkSession, root: str) -> DataFrame:
    """The change feed stored as ``profile_changes.parquet``, a file or a dataset folder, in a table folder."""
    return read_change_feed(spark, f"{root.rstrip('/')}/{FEED}")


# --- building blocks ------------------------------------------------------------

EVENT_COLUMNS = ["resume_token", "op", "doc_id", "userName", "location", "cluster_time"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per token with its earliest ``received_at`` (update-mode aggregation).

    ``_first_batch``, ``_best_batch`` and ``_last_batch`` are the batch timestamps
    of the delivery read first, of the earliest one and of the one read last.
    """
    tagged = feed.withColumn("_batch", F.current_timestamp())
    # The earliest delivery wins; the other columns only break exact ties so
    # that a token reused for different events still resolves the same way.
    first = F.min(F.struct(F.col("received_at").alias("first_received_at"),
                           *[F.col(c) for c in ["cluster_time", "op", "doc_id", "userName", "location"]], "_batch"))
    return tagged.groupBy("resume_token").agg(
        first.alias("_first"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    ).select("resume_token", *[F.col(f"_first.{c}").alias(c) for c in EVENT_COLUMNS[1:]],
             F.col("_first.first_received_at").alias("first_received_at"),
             "_first_batch", F.col("_first._batch").alias("_best_batch"), "_last_batch")


def news_of_batch(updates: DataFrame) -> DataFrame:
    """Rows of a ``first_deliveries`` batch output that the batch brought.

    These are tokens seen for the first time and, with ``correction`` set,
    tokens of which an earlier delivery than the known one turned up.
    """
    return updates.where(F.col("_best_batch") == F.col("_last_batch")) \
        .select(*EVENT_COLUMNS, "first_received_at",
                (F.col("_first_batch") < F.col("_last_batch")).alias("correction"))


def _latest_setting(condition: Column, value: Column) -> Column:
    return F.max(F.when(condition, F.struct(F.col("cluster_time").alias("t"),
                                            F.col("resume_token").alias("k"),
                                            value.alias("v"))))


def document_fold(events: DataFrame) -> DataFrame:
    """Current state per document from its distinct events, in any arrival order.

    Insert and replace set both fields, an update sets only its non-NULL
    fields, and a delete removes the document (an update after a delete
    recreates it with the other field NULL). The latest event decides whether
    the document is present. Columns: ``doc_id, present, userName, location,
    last_change, events``, and ``_user_set`` and ``_loc_set``, which tell
    whether any event set the field.
    """
    op = F.col("op")
    resets = op.isin("insert", "replace", "delete")
    kept = lambda c: F.when(op != "delete", F.col(c))
    folded = events.groupBy("doc_id").agg(
        F.max(F.struct(F.col("cluster_time").alias("t"), F.col("resume_token").alias("k"),
                       op.alias("op"))).alias("_last"),
        _latest_setting(resets | ((op == "update") & F.col("userName").isNotNull()), kept("userName")).alias("_u"),
        _latest_setting(resets | ((op == "update") & F.col("location").isNotNull()), kept("location")).alias("_l"),
        F.count(F.lit(1)).alias("events"),
    )
    return folded.select(
        "doc_id",
        (F.col("_last.op") != "delete").alias("present"),
        F.col("_u.v").alias("userName"),
        F.col("_l.v").alias("location"),
        F.col("_last.t").alias("last_change"),
        "events",
        F.col("_u").isNotNull().alias("_user_set"),
        F.col("_l").isNotNull().alias("_loc_set"),
    )


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


# --- sinks ---------------------------------------------------------------------------

def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def write_batch_once(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder unless an earlier attempt committed it.

    A replayed batch has the same input and state, so its committed output
    stands; an attempt that stopped before committing is overwritten.
    """
    folder = f"{sink}/batch_id={batch_id}"
    if not committed(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All batches of a sink with their ``batch_id``; empty when none was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, sink):  # before the first batch
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that a file sink has committed; none if the stream had no input."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return first_per_key(log, keys, [-F.col("batch_id")], values)


def run_stream(df: DataFrame, checkpoint: str, *, output_mode: str = "append",
               foreach_batch: Callable[[DataFrame, int], None] | None = None,
               path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a query with a checkpoint; wait for it when it drains the input."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- jobs ----------------------------------------------------------------------------

DEDUP_SCHEMA = T.StructType([
    schemas.PROFILE_CHANGES["resume_token"], schemas.PROFILE_CHANGES["op"],
    schemas.PROFILE_CHANGES["doc_id"], schemas.PROFILE_CHANGES["userName"],
    schemas.PROFILE_CHANGES["location"], schemas.PROFILE_CHANGES["cluster_time"],
    T.StructField("first_received_at", T.TimestampType()), T.StructField("correction", T.BooleanType()),
])


def dedup_stream(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit every change event into ``sink``, and again if an earlier delivery of it is read later."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(news_of_batch(batch), sink, batch_id)
    return run_stream(first_deliveries(feed), checkpoint, output_mode="update",
                      foreach_batch=emit, available_now=available_now)


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    """One row per event, from its earliest delivery."""
    return latest_per_key(read_batches(spark, sink, DEDUP_SCHEMA), ["resume_token"]).drop("correction")


def event_batches(feed: DataFrame, work: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """De-duplicate ``feed`` into ``work/events`` and call ``on_batch`` with the events each batch brought.

    They have the columns of ``DEDUP_SCHEMA``. A batch that is repeated after a
    failure brings the same events under the same number.
    """
    spark, sink = feed.sparkSession, f"{work}/events"

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(news_of_batch(batch), sink, batch_id)
        on_batch(spark.read.schema(DEDUP_SCHEMA).parquet(f"{sink}/batch_id={batch_id}"), batch_id)

    run_stream(first_deliveries(feed), f"{work}/events_checkpoint", output_mode="update", foreach_batch=emit)


def current_versions(log: DataFrame, work: str) -> DataFrame:
    """Rows of a log with ``resume_token`` and ``batch_id`` whose event was not corrected by a later batch."""
    corrections = read_batches(log.sparkSession, f"{work}/events", DEDUP_SCHEMA).where("correction") \
        .select(F.col("resume_token").alias("_token"), F.col("batch_id").alias("_since"))
    return log.join(corrections, (F.col("resume_token") == F.col("_token")) & (F.col("batch_id") < F.col("_since")),
                    "left_anti")


def current_before(log: DataFrame, events: DataFrame) -> DataFrame:
    """The versions in ``log``, of earlier batches, that the corrections among ``events`` replace."""
    corrected = log.join(events.where("correction").select("resume_token"), "resume_token", "left_semi")
    return latest_per_key(corrected, ["resume_token"])


def current_events(spark: SparkSession, work: str) -> DataFrame:
    """Every event read so far, as its earliest delivery has it."""
    return current_versions(read_batches(spark, f"{work}/events", DEDUP_SCHEMA), work)


def documents_touched(spark: SparkSession, work: str, batch_id: int) -> DataFrame:
    """The documents of a batch's events, and those that corrected events were about before; one column, ``_doc``."""
    log = read_batches(spark, f"{work}/events", DEDUP_SCHEMA)
    news = log.where(F.col("batch_id") == batch_id)
    before = log.where(F.col("batch_id") < batch_id) \
        .join(news.where("correction").select("resume_token"), "resume_token", "left_semi")
    return news.select(F.col("doc_id").alias("_doc")).unionByName(before.select(F.col("doc_id").alias("_doc"))).distinct()


def events_of_documents(spark: SparkSession, work: str, touched: DataFrame) -> DataFrame:
    """All current events of the documents in ``touched``."""
    return current_events(spark, work).join(touched, F.col("doc_id") == F.col("_doc"), "left_semi")


def per_document(feed: DataFrame, work: str, derive: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Keep a table that ``derive`` makes of each document's events, and return it.

    ``derive`` gets all events of some documents and returns rows with ``doc_id``.
    A batch replaces the rows of the documents it touches, which may leave none.
    """
    spark = feed.sparkSession
    types = T.StructType(spark.createDataFrame([], schema).schema.fields)
    ids = T.StructType([types["doc_id"]])

    def refresh(_: DataFrame, batch_id: int) -> None:
        touched = documents_touched(spark, work, batch_id)
        write_batch(derive(events_of_documents(spark, work, touched)).select(*types.names), f"{work}/rows", batch_id)
        write_batch(touched.select(F.col("_doc").alias("doc_id")), f"{work}/touched", batch_id)

    event_batches(feed, work, refresh)
    latest = read_batches(spark, f"{work}/touched", ids).groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))
    return read_batches(spark, f"{work}/rows", types).join(latest, ["doc_id", "batch_id"]).select(*types.names)


def stream_change_dedup(feed: DataFrame, work: str) -> DataFrame:
    dedup_stream(feed, f"{work}/events", f"{work}/checkpoint")
    return read_dedup_sink(feed.sparkSession, f"{work}/events")


def stream_change_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_change_dedup(feed_of_tables(spark, root), new_run_folder(spark, "stream_change_dedup"))


LATE_SCHEMA = T.StructType([
    schemas.PROFILE_CHANGES["resume_token"], schemas.PROFILE_CHANGES["doc_id"],
    schemas.PROFILE_CHANGES["cluster_time"], T.StructField("first_received_at", T.TimestampType()),
    T.StructField("delay_us", T.LongType()),
])


def stream_late_change_report(feed: DataFrame, work: str, late_after_us: int = HOUR_MICROS) -> DataFrame:
    """Events whose first delivery came more than ``late_after_us`` after they happened."""
    sink = f"{work}/late"

    def emit(batch: DataFrame, batch_id: int) -> None:
        delay = F.unix_micros("first_received_at") - F.unix_micros("cluster_time")
        events = news_of_batch(batch).withColumn("delay_us", delay)
        # A correction may say that an event was not late after all.
        write_batch(events.where((F.col("delay_us") > late_after_us) | F.col("correction"))
                    .select(*LATE_SCHEMA.names), sink, batch_id)

    run_stream(first_deliveries(feed), f"{work}/checkpoint", output_mode="update", foreach_batch=emit)
    return latest_per_key(read_batches(feed.sparkSession, sink, LATE_SCHEMA), ["resume_token"]) \
        .where(F.col("delay_us") > late_after_us)


def stream_late_change_report_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_late_change_report(feed_of_tables(spark, root), new_run_folder(spark, "stream_late_change_report"))


ELEMENTS_SCHEMA = T.StructType([
    *[schemas.PROFILE_CHANGES[c] for c in ("resume_token", "doc_id", "cluster_time")], T.StructField("pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS],
])


def stream_location_flatten(feed: DataFrame, work: str) -> DataFrame:
    """Location elements of every distinct event."""
    sink = f"{work}/elements"

    def flatten(events: DataFrame, batch_id: int) -> None:
        write_batch(location_elements(events, ["resume_token", "doc_id", "cluster_time"]), sink, batch_id)

    event_batches(feed, work, flatten)
    return current_versions(read_batches(feed.sparkSession, sink, ELEMENTS_SCHEMA), work).drop("batch_id")


def stream_location_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_location_flatten(feed_of_tables(spark, root), new_run_folder(spark, "stream_location_flatten"))


PAIRS_SCHEMA = T.StructType([
    schemas.PROFILE_CHANGES["resume_token"], schemas.PROFILE_CHANGES["doc_id"],
    T.StructField("bridge_id", T.LongType()), T.StructField("enriched_contact_id", T.LongType()),
])


def stream_enrich_with_bridge(feed: DataFrame, bridge: DataFrame, work: str) -> DataFrame:
    """Each distinct non-delete event joined to the bridge rows carrying its user name."""
    sink = f"{work}/pairs"
    b = bridge.where(F.col("social_profile_user_name").isNotNull()).select(
        F.col("id").alias("bridge_id"), "enriched_contact_id", F.col("social_profile_user_name").alias("_name"))

    def join(events: DataFrame, batch_id: int) -> None:
        named = events.where((F.col("op") != "delete") & F.col("userName").isNotNull())
        write_batch(named.join(b, F.col("userName") == F.col("_name")).select(*PAIRS_SCHEMA.names), sink, batch_id)

    event_batches(feed, work, join)
    return current_versions(read_batches(feed.sparkSession, sink, PAIRS_SCHEMA), work).drop("batch_id")


def stream_enrich_with_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.tables import Catalog
    return stream_enrich_with_bridge(feed_of_tables(spark, root), Catalog(spark, root).contact_social_profile(),
                                     new_run_folder(spark, "stream_enrich_with_bridge"))


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("op", T.StringType()),
    T.StructField("events", T.LongType()),
])


def stream_changes_per_hour(feed: DataFrame, work: str) -> DataFrame:
    """Distinct events per UTC hour of event time and operation, however late they arrive.

    Each batch writes how many events it adds to an hour and, for corrected
    events, how many it takes away from the hour they were in. The counts are
    the sums over all batches.
    """
    spark, sink = feed.sparkSession, f"{work}/counts"
    hour = hour_start("cluster_time").alias("window_start")

    def count(events: DataFrame, batch_id: int) -> None:
        log = read_batches(spark, f"{work}/events", DEDUP_SCHEMA).where(F.col("batch_id") < batch_id)
        replaced = current_before(log, events)
        signed = events.select(hour, "op", F.lit(1).cast("long").alias("n")) \
            .unionByName(replaced.select(hour, "op", F.lit(-1).cast("long").alias("n")))
        write_batch(signed.groupBy("window_start", "op").agg(F.sum("n").alias("events")), sink, batch_id)

    event_batches(feed, work, count)
    return read_batches(spark, sink, HOURLY_SCHEMA).groupBy("window_start", "op").agg(F.sum("events").alias("events")) \
        .where("events > 0")


def stream_changes_per_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_changes_per_hour(feed_of_tables(spark, root), new_run_folder(spark, "stream_changes_per_hour"))


def stream_watermark_hourly_counts(feed: DataFrame, work: str, delay: str = "2 hours") -> DataFrame:
    """Hourly counts finalised under a watermark on event time.

    Events are de-duplicated within the watermark, then counted per one-hour
    tumbling window. An hour is written once, when the watermark (the latest
    event time seen minus ``delay``) passes its end; events that arrive after
    their hour was written are dropped. Hours still open when the input ends
    stay in state until later data closes them.
    """
    events = feed.withWatermark("cluster_time", delay).dropDuplicatesWithinWatermark(["resume_token"])
    counts = events.groupBy(F.window("cluster_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("events")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    run_stream(counts, f"{work}/checkpoint", path=f"{work}/hours")
    return read_sink(feed.sparkSession, f"{work}/hours",
                     "window_start timestamp, window_end timestamp, events long")


def stream_watermark_hourly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_watermark_hourly_counts(feed_of_tables(spark, root),
                                          new_run_folder(spark, "stream_watermark_hourly_counts"))


STATE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("present", T.BooleanType()),
    T.StructField("userName", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("last_change", T.TimestampType()), T.StructField("events", T.LongType()),
])


def document_state_stream(feed: DataFrame, work: str, on_batch: Callable[[int], None] | None = None) -> None:
    """Keep per-document folds in ``work/documents``: each batch writes the documents it touched.

    A document whose only events turned out to be another's is not present.
    """
    spark = feed.sparkSession

    def emit(_: DataFrame, batch_id: int) -> None:
        touched = documents_touched(spark, work, batch_id)
        folds = touched.join(document_fold(events_of_documents(spark, work, touched)), F.col("_doc") == F.col("doc_id"), "left") \
            .withColumn("doc_id", F.col("_doc")).withColumn("present", F.coalesce("present", F.lit(False)))
        write_batch(folds.select(*STATE_SCHEMA.names), f"{work}/documents", batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    event_batches(feed, work, emit)


def current_documents(spark: SparkSession, sink: str) -> DataFrame:
    """The latest fold of every document in a state sink (present or deleted)."""
    return latest_per_key(read_batches(spark, sink, STATE_SCHEMA), ["doc_id"])


def stream_document_latest_state(feed: DataFrame, work: str) -> DataFrame:
    """Current ``userName`` and ``location`` of every present document, from the feed alone."""
    document_state_stream(feed, work)
    return current_documents(feed.sparkSession, f"{work}/documents").where("present") \
        .select("doc_id", "userName", "location", "last_change", "events")


def stream_document_latest_state_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_document_latest_state(feed_of_tables(spark, root),
                                        new_run_folder(spark, "stream_document_latest_state"))


def merge_collection(snapshot: DataFrame, folds: DataFrame) -> DataFrame:
    """Apply document folds to a collection snapshot: update, insert and delete by ``_id``.

    A fold that set a field wins over the snapshot's value; a document whose
    latest event is a delete is removed; ids absent from the snapshot are
    inserted with a NULL legacy ``id``.
    """
    s = snapshot.select(F.col("_id").alias("_s_id"), F.col("id").alias("_s_legacy"),
                        F.col("userName").alias("_s_user"), F.col("location").alias("_s_loc"),
                        F.col("updatedAt").alias("_s_time"), F.lit(True).alias("_s"))
    f = folds.select("doc_id", "present", "_user_set", "_loc_set", F.col("userName").alias("_f_user"),
                     F.col("location").alias("_f_loc"), "last_change")
    j = s.join(f, s["_s_id"] == f["doc_id"], "full_outer")
    has_fold = F.col("doc_id").isNotNull()
    out = j.where(F.when(has_fold, F.col("present")).otherwise(F.lit(True)))
    return out.select(
        F.coalesce("_s_id", "doc_id").alias("_id"),
        F.col("_s_legacy").alias("id"),
        F.when(has_fold & F.col("_user_set"), F.col("_f_user")).otherwise(F.col("_s_user")).alias("userName"),
        F.when(has_fold & F.col("_loc_set"), F.col("_f_loc")).otherwise(F.col("_s_loc")).alias("location"),
        F.when(has_fold, F.col("last_change")).otherwise(F.col("_s_time")).alias("updatedAt"),
    )


FOLD_COLUMNS = ("doc_id string, present boolean, _user_set boolean, _loc_set boolean, userName string, "
                "location string, last_change timestamp")


def later_events(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events that happened after their document's ``updatedAt`` in the snapshot, or to documents not in it.

    A snapshot document with an unknown ``updatedAt`` takes no events: no time is later than it.
    """
    times = snapshot.select(F.col("_id").alias("_snap_id"), F.col("updatedAt").alias("_snap_time"))
    return events.join(times, events["doc_id"] == times["_snap_id"], "left") \
        .where(F.col("_snap_id").isNull() | (F.col("cluster_time") > F.col("_snap_time"))) \
        .drop("_snap_id", "_snap_time")


def apply_changes_to_collection(feed: DataFrame, snapshot: DataFrame, work: str) -> DataFrame:
    """Upsert the change feed into the stored collection and return its current state.

    The snapshot holds one row per ``_id``. Events of a snapshot document
    apply only when they happened after its ``updatedAt``. Every micro-batch
    folds the documents it touched anew, then the stored collection
    (``work/collection``) is rebuilt from the snapshot and the latest fold per
    document; rerunning with no new events changes nothing.
    """
    spark = feed.sparkSession
    # Saved once: every micro-batch reads it, and so does the merge at the end.
    snap = stage(snapshot.select("_id", "id", "userName", "location", "updatedAt"), f"{work}/snapshot")
    latest = per_document(feed, work, lambda events: document_fold(later_events(events, snap)), FOLD_COLUMNS)
    collection = ParquetTarget(f"{work}/collection")
    return publish(merge_collection(snap, latest), collection, f"{work}/staging")


def apply_changes_to_collection_job(spark: SparkSession, root: str) -> DataFrame:
    from ..plans.documents import document_latest_version
    from ..sources.tables import Catalog
    snapshot = document_latest_version(Catalog(spark, root).contact_profiles())
    return apply_changes_to_collection(feed_of_tables(spark, root), snapshot,
                                       new_run_folder(spark, "apply_changes_to_collection"))


def document_winners(documents: DataFrame) -> DataFrame:
    """Winning location per user name over present documents.

    Smallest position, then the latest change, then the smallest document id.
    """
    present = documents.where(F.col("present") & F.col("userName").isNotNull())
    elements = location_elements(present, ["userName", "doc_id", "last_change"])
    order = [F.col("pos"), descending("last_change"), F.col("doc_id")]
    return first_per_key(elements, ["userName"], order, LOCATION_COLUMNS)


def affected_names(log: DataFrame, batch_id: int) -> DataFrame:
    """User names whose winner batch ``batch_id`` of a fold log can change.

    These are the names the batch's documents carry now and the names the
    same documents carried before the batch (a rename or delete takes a
    document away from its old name). One column, ``_name``.
    """
    changed = log.where(F.col("batch_id") == batch_id).select("doc_id", "userName")
    ids = changed.select(F.col("doc_id").alias("_changed_id"))
    earlier = log.where(F.col("batch_id") < batch_id)
    before = latest_per_key(earlier.join(ids, earlier["doc_id"] == ids["_changed_id"], "left_semi"), ["doc_id"])
    names = changed.select("userName").unionByName(before.select("userName"))
    return names.where(F.col("userName").isNotNull()).distinct().select(F.col("userName").alias("_name"))


def refresh_names(previous: DataFrame, base: DataFrame, documents: DataFrame, names: DataFrame) -> DataFrame:
    """``previous`` with the rows of ``names`` recomputed from ``base`` and the current documents.

    Only the documents that now carry one of ``names`` are parsed. A named
    row takes its name's winner, NULLs included, or its ``base`` values when
    the name has no winner any more; rows of other names are kept as they are.
    """
    def with_name(df: DataFrame, how: str) -> DataFrame:
        return df.join(names, df["social_profile_user_name"] == names["_name"], how)

    current = documents.join(names, documents["userName"] == names["_name"], "left_semi")
    recomputed = keyed_update(with_name(base, "left_semi"), document_winners(current),
                              "social_profile_user_name", "userName", LOCATION_COLUMNS, check_unique=False)
    return with_name(previous, "left_anti").unionByName(recomputed)


def stream_location_upsert(feed: DataFrame, bridge: DataFrame, target: BucketedTarget | ParquetTarget, work: str,
                           after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Keep the bridge table's locations current from the change feed.

    The target starts as the original bridge rows, in buckets of the user name.
    After every micro-batch only the user names the batch touched are recomputed
    (``refresh_names``), so the location text of unchanged documents is never
    parsed again, and only the buckets of these names are read, written and
    replaced, through a staging copy. Rows whose name lost its winner (document
    deleted or renamed) return to their original values. A run that stopped while
    it replaced buckets completes that when the batch is repeated. A target without
    buckets is read and replaced whole.
    ``after_batch`` is called with the batch id once the target of that batch is
    published.
    """
    spark = feed.sparkSession
    sink = f"{work}/documents"
    bucketed = isinstance(target, BucketedTarget)
    original = replace(target, path=f"{work}/original")
    if not committed(spark, original.path):
        original.replace(bridge.select("id", "social_profile_user_name", *LOCATION_COLUMNS))
    if not committed(spark, target.path):  # new: start from all documents known so far
        target.replace(full_recompute(original.read(spark), current_documents(spark, sink)))

    def republish(batch_id: int) -> None:
        staging = f"{work}/staging/batch_id={batch_id}"
        if not finish_publish(spark, target, staging):
            log = read_batches(spark, sink, STATE_SCHEMA)
            names = stage(affected_names(log, batch_id), f"{staging}-names")
            touched = [target.buckets_of(names)] if bucketed else []
            if touched != [[]]:
                publish(refresh_names(target.read(spark, *touched), original.read(spark, *touched),
                                      latest_per_key(log, ["doc_id"]), names), target, staging)
            remove_own_folder(spark, f"{staging}-names")
        remove_own_folder(spark, staging)
        if after_batch is not None:
            after_batch(batch_id)

    document_state_stream(feed, work, on_batch=republish)
    return target.read(spark)


def full_recompute(base: DataFrame, documents: DataFrame) -> DataFrame:
    """The bridge rows with the winners of every current document applied."""
    return keyed_update(base, document_winners(documents), "social_profile_user_name", "userName",
                        LOCATION_COLUMNS, check_unique=False)


def row_differences(got: DataFrame, want: DataFrame) -> DataFrame:
    """Rows of ``got`` and ``want`` that the other lacks, as bags, with ``side`` saying whose."""
    return got.exceptAll(want).select(F.lit("target_only").alias("side"), "*") \
        .unionByName(want.exceptAll(got).select(F.lit("recompute_only").alias("side"), "*"))


CONSISTENCY_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("social_profile_user_name", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS],
])


def stream_bridge_consistency_check(feed: DataFrame, bridge: DataFrame, target: BucketedTarget,
                                    work: str) -> DataFrame:
    """Keep the bridge locations current and check every batch against a full recompute.

    After each micro-batch of ``stream_location_upsert`` the published target
    is compared, row for row, with the bridge rows recomputed from the whole
    current document state. Differences of each batch are written to
    ``work/consistency``; the result holds them all with their ``batch_id``
    and is empty when the incremental updates are right.
    """
    spark = feed.sparkSession
    base = bridge.select("id", "social_profile_user_name", *LOCATION_COLUMNS)
    sink = f"{work}/consistency"

    def compare(batch_id: int) -> None:
        documents = latest_per_key(read_batches(spark, f"{work}/documents", STATE_SCHEMA), ["doc_id"])
        diff = row_differences(target.read(spark), full_recompute(base, documents))
        write_batch(diff, sink, batch_id)

    stream_location_upsert(feed, bridge, target, work, after_batch=compare)
    return read_batches(spark, sink, CONSISTENCY_SCHEMA)


#: A batch reads and writes whole buckets of about so many rows.
ROWS_PER_BUCKET = 250_000


def _tables_and_target(spark: SparkSession, root: str, work: str) -> tuple[DataFrame, DataFrame, BucketedTarget]:
    from ..sources.tables import Catalog
    bridge = Catalog(spark, root).contact_social_profile()
    buckets = max(8, bridge.count() // ROWS_PER_BUCKET)
    return feed_of_tables(spark, root), bridge, BucketedTarget(f"{work}/target", "social_profile_user_name", buckets)


def stream_bridge_consistency_check_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream_bridge_consistency_check")
    return stream_bridge_consistency_check(*_tables_and_target(spark, root, work), work)


def stream_location_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream_location_upsert")
    return stream_location_upsert(*_tables_and_target(spark, root, work), work)
