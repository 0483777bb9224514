"""Streaming jobs over the change feed, with the feed arriving in several batches."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from recordlink.plans.documents import document_latest_version
from recordlink.sources.sinks import BucketedTarget
from recordlink.sources.tables import Catalog
from recordlink.streaming import changes

from .test_reference_sql import bag, check


def land(spark, folder, tmp_path, slices=5):
    """Write the feed as arrival-ordered files, one after another; return the glob."""
    feed = Catalog(spark, folder).profile_changes()
    micros = F.unix_micros("received_at")
    cuts = feed.select(micros.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.001)
    edges = [None, *cuts, None]
    for i in range(slices):
        part = feed
        if edges[i] is not None:
            part = part.where(micros > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            part = part.where(micros <= F.lit(int(edges[i + 1])))
        part.coalesce(1).write.parquet(str(tmp_path / "landing" / f"slice-{i:03d}"))
        time.sleep(0.01)
    return str(tmp_path / "landing" / "*")


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    """The odd-rows feed in slices; some of its tokens carry two different events."""
    return land(spark, odd, tmp_path_factory.mktemp("feed"))


@pytest.fixture(scope="module")
def landed01(spark, sf01, tmp_path_factory):
    """The sf0.01 feed in slices; redeliveries repeat their event."""
    return land(spark, sf01, tmp_path_factory.mktemp("feed01"))


def feed(spark, glob):
    return changes.read_change_feed(spark, glob, max_files_per_trigger=1)


def test_dedup_over_batches(spark, odd, landed, tmp_path):
    check(spark, odd, "change_events_first_delivery", changes.stream_change_dedup(feed(spark, landed), str(tmp_path)))


def test_late_report_over_batches(spark, odd, landed, tmp_path):
    check(spark, odd, "late_change_events", changes.stream_late_change_report(feed(spark, landed), str(tmp_path)))


def test_document_state_over_batches(spark, sf01, landed01, tmp_path):
    out = changes.stream_document_latest_state(feed(spark, landed01), str(tmp_path))
    check(spark, sf01, "document_state_from_changes", out)


def test_hourly_counts_over_batches(spark, sf01, landed01, tmp_path):
    check(spark, sf01, "hourly_change_counts", changes.stream_changes_per_hour(feed(spark, landed01), str(tmp_path)))


def test_flatten_and_enrich_over_batches(spark, sf01, landed01, tmp_path):
    check(spark, sf01, "change_event_location_elements",
          changes.stream_location_flatten(feed(spark, landed01), str(tmp_path / "a")))
    bridge = Catalog(spark, sf01).contact_social_profile()
    check(spark, sf01, "change_event_bridge_pairs",
          changes.stream_enrich_with_bridge(feed(spark, landed01), bridge, str(tmp_path / "b")))


def test_collection_upsert_over_batches(spark, sf01, landed01, tmp_path):
    snapshot = document_latest_version(Catalog(spark, sf01).contact_profiles())
    out = changes.apply_changes_to_collection(feed(spark, landed01), snapshot, str(tmp_path))
    check(spark, sf01, "collection_after_changes", out)
    rows = bag(out.collect())
    again = changes.apply_changes_to_collection(feed(spark, landed01), snapshot, str(tmp_path))
    assert bag(again.collect()) == rows


def test_bridge_upsert_over_batches(spark, sf01, landed01, tmp_path):
    bridge = Catalog(spark, sf01).contact_social_profile()
    out = changes.stream_location_upsert(feed(spark, landed01), bridge, bucketed(tmp_path),
                                         str(tmp_path))
    check(spark, sf01, "bridge_locations_from_changes", out)


def test_jobs_take_each_event_from_its_earliest_delivery(spark, odd, landed, tmp_path):
    """The odd feed reuses tokens for different events; each token stands for its first delivery."""
    check(spark, odd, "document_state_from_changes",
          changes.stream_document_latest_state(feed(spark, landed), str(tmp_path / "state")))
    check(spark, odd, "hourly_change_counts",
          changes.stream_changes_per_hour(feed(spark, landed), str(tmp_path / "hours")))
    check(spark, odd, "change_event_location_elements",
          changes.stream_location_flatten(feed(spark, landed), str(tmp_path / "flat")))
    bridge = Catalog(spark, odd).contact_social_profile()
    check(spark, odd, "change_event_bridge_pairs",
          changes.stream_enrich_with_bridge(feed(spark, landed), bridge, str(tmp_path / "pairs")))
    check(spark, odd, "bridge_locations_from_changes",
          changes.stream_location_upsert(feed(spark, landed), bridge, bucketed(tmp_path),
                                         str(tmp_path / "upsert")))


def test_collection_upsert_keeps_documents_with_unknown_time(spark, odd, landed, tmp_path):
    """A stored document whose updatedAt is NULL takes no events."""
    snapshot = document_latest_version(Catalog(spark, odd).contact_profiles())
    check(spark, odd, "collection_after_changes",
          changes.apply_changes_to_collection(feed(spark, landed), snapshot, str(tmp_path)))


def test_restart_from_checkpoint_emits_each_event_once(spark, odd, landed, tmp_path):
    sink, cp = str(tmp_path / "events"), str(tmp_path / "cp")
    for stop_after in (1, 2):
        q = changes.dedup_stream(feed(spark, landed), sink, cp, available_now=False)
        start = time.time()
        while time.time() - start < 60:
            if sum(1 for p in q.recentProgress if p.get("numInputRows", 0) > 0) >= stop_after:
                break
            time.sleep(0.1)
        q.stop()
    changes.dedup_stream(feed(spark, landed), sink, cp)
    check(spark, odd, "change_events_first_delivery", changes.read_dedup_sink(spark, sink))


def bucketed(folder):
    return BucketedTarget(str(folder / "t"), "social_profile_user_name", 16)


def _ts(h, m=0):
    return dt.datetime(2026, 1, 1, h, m)


def test_fold_rules_on_literal_events(spark, tmp_path):
    # Made-up change events for the test; each list is one arriving file.
    rows = [
        [("t1", "insert", "d1", "ann", "[]", _ts(1), _ts(1, 1)),
         ("t2", "update", "d1", None, "[{}]", _ts(3), _ts(3, 1)),
         ("t3", "delete", "d2", None, None, _ts(2), _ts(2, 1)),
         ("t4", "update", "d2", "bob", None, _ts(4), _ts(4, 1))],
        [("t2", "update", "d1", None, "[{}]", _ts(3), _ts(5)),       # redelivery
         ("t5", "replace", "d1", "Ann", None, _ts(2), _ts(6)),       # late: before t2 in event time
         ("t6", "delete", "d3", None, None, _ts(1), _ts(6))],
    ]
    schema = "resume_token string, op string, doc_id string, userName string, location string, " \
             "cluster_time timestamp, received_at timestamp"
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"s{i}"))
        time.sleep(0.01)
    src = changes.read_change_feed(spark, str(tmp_path / "in" / "*"), max_files_per_trigger=1)
    state = {r.doc_id: tuple(r) for r in changes.stream_document_latest_state(src, str(tmp_path / "w")).collect()}
    assert state == {
        "d1": ("d1", "Ann", "[{}]", _ts(3), 3),
        "d2": ("d2", "bob", None, _ts(4), 2),
    }
    src = changes.read_change_feed(spark, str(tmp_path / "in" / "*"), max_files_per_trigger=1)
    dedup = {r.resume_token: r.first_received_at for r in changes.stream_change_dedup(src, str(tmp_path / "x")).collect()}
    assert len(dedup) == 6 and dedup["t2"] == _ts(3, 1)


def test_watermark_counts_close_hours_and_drop_late_events(spark, tmp_path):
    # Made-up change events for the test; each list is one arriving file.
    def ins(tok, h, m, arrive):
        return (tok, "insert", f"d{tok}", "u", None, _ts(h, m), arrive)

    files = [
        [ins("a", 0, 10, _ts(6)), ins("b", 0, 20, _ts(6)), ins("c", 1, 10, _ts(6))],
        [ins("a", 0, 10, _ts(7)),                       # redelivery within the watermark
         ins("d", 5, 30, _ts(7))],                      # moves the watermark to 03:30
        [ins("e", 0, 50, _ts(8)),                       # hour 00 is still open: counted,
         ins("f", 5, 40, _ts(8))],                      # then hours 00 and 01 are written
        [ins("g", 1, 30, _ts(9))],                      # hour 01 was written: dropped
    ]
    schema = "resume_token string, op string, doc_id string, userName string, location string, " \
             "cluster_time timestamp, received_at timestamp"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"s{i}"))
        time.sleep(0.05)
    src = changes.read_change_feed(spark, str(tmp_path / "in" / "*"), max_files_per_trigger=1)
    got = {(r.window_start, r.window_end): r.events
           for r in changes.stream_watermark_hourly_counts(src, str(tmp_path / "w")).collect()}
    # Hour 05 is still open at the end of the input, so it is not written.
    assert got == {(_ts(0), _ts(1)): 3, (_ts(1), _ts(2)): 1}


def test_incremental_bridge_upsert_equals_full_recompute_after_every_batch(spark, odd, tmp_path):
    """Each run picks up one newly landed slice and continues from the same checkpoints."""
    full = Catalog(spark, odd).profile_changes()
    micros = F.unix_micros("received_at")
    cuts = full.select(micros.alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.001)
    edges = [None, *cuts, None]
    bridge = Catalog(spark, odd).contact_social_profile()
    target, work = bucketed(tmp_path), str(tmp_path / "w")
    for i in range(4):
        part = full
        if edges[i] is not None:
            part = part.where(micros > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            part = part.where(micros <= F.lit(int(edges[i + 1])))
        part.write.parquet(str(tmp_path / "landing" / f"slice-{i}"))
        src = changes.read_change_feed(spark, str(tmp_path / "landing" / "*"))
        diff = changes.stream_bridge_consistency_check(src, bridge, target, work)
        assert diff.count() == 0, i
    checked = [f for f in (tmp_path / "w" / "consistency").iterdir() if f.name.startswith("batch_id=")]
    assert len(checked) == 4
    check(spark, odd, "bridge_locations_from_changes", target.read(spark))


def test_row_differences_are_bag_differences(spark):
    # Made-up rows for the test.
    got = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, v string")
    want = spark.createDataFrame([(1, "a"), (2, "c")], "id bigint, v string")
    rows = sorted(tuple(r) for r in changes.row_differences(got, want).collect())
    assert rows == [("recompute_only", 2, "c"), ("target_only", 1, "a"), ("target_only", 2, "b")]


def test_rename_refreshes_old_and_new_names_only(spark):
    # Made-up document folds for the test: d1 is renamed from ann to carl in batch 1.
    log = spark.createDataFrame([
        ("d1", True, "ann", '[{"city":"A"}]', _ts(1), 1, 0),
        ("d2", True, "bob", '[{"city":"B"}]', _ts(1), 1, 0),
        ("d1", True, "carl", '[{"city":"A"}]', _ts(2), 2, 1),
    ], "doc_id string, present boolean, userName string, location string, last_change timestamp, "
       "events bigint, batch_id bigint")
    names = {r._name for r in changes.affected_names(log, 1).collect()}
    assert names == {"ann", "carl"}
    cols = "id bigint, social_profile_user_name string, city string, country string, state string, " \
           "original_location string"
    base = spark.createDataFrame([(1, "ann", "a0", None, None, None), (2, "bob", "b0", None, None, None),
                                  (3, "carl", "c0", None, None, None)], cols)
    previous = spark.createDataFrame([(1, "ann", "A", None, None, None), (2, "bob", "B", None, None, None),
                                      (3, "carl", "c0", None, None, None)], cols)
    documents = changes.latest_per_key(log, ["doc_id"])
    out = changes.refresh_names(previous, base, documents, changes.affected_names(log, 1))
    got = {r.id: r.city for r in out.collect()}
    assert got == {1: "a0", 2: "B", 3: "A"}


def test_a_batch_rewrites_only_the_buckets_of_its_names(spark, tmp_path):
    # Made-up bridge rows and change events; each list is one arriving file.
    schema = "resume_token string, op string, doc_id string, userName string, location string, " \
             "cluster_time timestamp, received_at timestamp"
    bridge = spark.createDataFrame([(i, f"user{i % 150}", "old", None, None, None) for i in range(300)],
                                   "id long, social_profile_user_name string, city string, country string, "
                                   "state string, original_location string")
    files = [[("t1", "insert", "d1", "user1", '[{"city":"A"}]', _ts(1), _ts(1))],
             [("t2", "insert", "d2", "user2", '[{"city":"B"}]', _ts(2), _ts(2)),
              ("t3", "delete", "d9", None, None, _ts(2), _ts(2))]]
    target = bucketed(tmp_path)

    def written():
        return {str(f.relative_to(target.path)) for f in (tmp_path / "t").rglob("part-*.parquet")}

    versions = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"s{i}"))
        src = changes.read_change_feed(spark, str(tmp_path / "in" / "*"))
        changes.stream_location_upsert(src, bridge, target, str(tmp_path / "w"))
        versions.append(written())
    new = versions[1] - versions[0]
    assert len(new) == 1 and len(versions[1]) == len(versions[0]) > 10
    rows = {r.id: r.city for r in target.read(spark).collect()}
    assert rows == {i: {1: "A", 2: "B"}.get(i % 150, "old") for i in range(300)}


def test_an_interrupted_replacement_of_buckets_is_completed(spark, tmp_path):
    from recordlink.sources.sinks import finish_publish, stage
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(40)], "id long, social_profile_user_name string")
    target = bucketed(tmp_path)
    target.replace(rows)
    touched = target.buckets_of(rows.where("id < 3").select("social_profile_user_name"))
    update = stage(target.read(spark, touched).withColumn("id", F.col("id") + 100), str(tmp_path / "staging"))
    for folder in touched[:1]:  # the run stopped after a bucket was removed
        for f in (tmp_path / "t" / f"social_profile_user_name_bucket={folder}").iterdir():
            f.unlink()
    assert finish_publish(spark, target, str(tmp_path / "staging"))
    moved = {r.id - 100 for r in update.collect()}
    assert {r.id for r in target.read(spark).collect()} == {i + 100 if i in moved else i for i in range(40)}
