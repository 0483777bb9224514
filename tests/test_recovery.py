"""Updates that stop while the target is being replaced, and change feeds in either layout."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from recordlink.plans import enrich
from recordlink.sources.sinks import ParquetTarget, PublishError
from recordlink.sources.tables import Catalog
from recordlink.streaming import changes


@dataclass(frozen=True)
class StoppingTarget(ParquetTarget):
    """Leaves a few rows behind and fails, like a run that is stopped half-way."""

    def replace(self, df):
        df.limit(5).write.mode("overwrite").parquet(self.path)
        raise OSError("stopped")


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("update", [
    enrich.staged_location_update, enrich.resumable_location_update,
    lambda target, docs, run: enrich.incremental_location_refresh(target, docs, f"{run}/state", run)])
def test_a_stopped_publish_is_completed(spark, sf001, tmp_path, update):
    cat = Catalog(spark, sf001)
    docs, path, run = cat.contact_profiles(), f"{tmp_path}/bridge", f"{tmp_path}/run"
    want = bag(enrich.keyed_location_update(cat.contact_social_profile(), docs))
    cat.contact_social_profile().write.parquet(path)
    with pytest.raises(PublishError):
        update(StoppingTarget(path), docs, run)
    assert ParquetTarget(path).read(spark).count() == 5
    for _ in range(2):
        assert bag(update(ParquetTarget(path), docs, run)) == want
        assert bag(ParquetTarget(path).read(spark)) == want


def test_the_streamed_update_recovers_a_damaged_target(spark, sf001, tmp_path):
    bridge = Catalog(spark, sf001).contact_social_profile()
    feed = lambda: changes.feed_of_tables(spark, sf001)
    want = bag(changes.stream_location_upsert(feed(), bridge, ParquetTarget(f"{tmp_path}/a"), f"{tmp_path}/wa"))
    target = ParquetTarget(f"{tmp_path}/b")
    changes.stream_location_upsert(feed(), bridge, target, f"{tmp_path}/wb")
    (tmp_path / "b" / "_SUCCESS").unlink()  # as a stop while replacing leaves it
    assert bag(changes.stream_location_upsert(feed(), bridge, target, f"{tmp_path}/wb")) == want


@pytest.mark.parametrize("job", [
    changes.stream_change_dedup_job, changes.stream_late_change_report_job, changes.stream_location_flatten_job,
    changes.stream_enrich_with_bridge_job, changes.stream_document_latest_state_job])
def test_the_feed_may_be_a_file_or_a_folder(spark, sf001, tmp_path, job):
    for table in ("contact_social_profile", "profile_changes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = bag(job(spark, sf001))
    assert want and bag(job(spark, str(tmp_path))) == want


def test_an_earlier_delivery_that_is_read_later_counts(spark, sf001, tmp_path):
    feed = Catalog(spark, sf001).profile_changes().limit(3)
    late = feed.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 DAYS"))
    work = f"{tmp_path}/work"
    for part in (late, feed):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        found = changes.stream_change_dedup(changes.read_change_feed(spark, f"{tmp_path}/feed"), work)
    first = {r.resume_token: r.received_at for r in feed.collect()}
    assert {r.resume_token: r.first_received_at for r in found.collect()} == first
