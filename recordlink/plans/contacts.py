"""Whole-contact jobs: one record per enriched contact, and the full contact sync."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import LOCATION_COLUMNS
from ..operators.profile import inventory
from ..sources.sinks import JdbcTarget, ParquetTarget, finish_publish, publish, stage
from ..sources.tables import Catalog
from ..workspace import new_run_folder
from .enrich import (
    apply_winners, contact_primary_location, first_element_text, location_candidates, staged_winners, unchanged,
    with_winner)
from .linking import linked_profile_count

log = logging.getLogger(__name__)


def _sorted_set(column: str) -> Column:
    return F.array_sort(F.collect_set(column))


def contact_master(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, aux: DataFrame,
                   docs: DataFrame) -> DataFrame:
    """One record per enriched contact of the mapping or the bridge table.

    Each source is reduced to one row per contact before the sources meet, so a
    contact that holds a large share of the mappings is counted in every task
    first, and repeated rows change nothing.
    """
    key = "enriched_contact_id"
    known = bridge.where(F.col(key).isNotNull())
    mapped = mapping.where(F.col(key).isNotNull()).groupBy(key) \
        .agg(F.count_distinct("contact_id").alias("product_contacts"))
    followers = aux.where("social_profile_id IS NOT NULL").groupBy("social_profile_id") \
        .agg(F.max("followers").alias("followers"))
    p = profiles.select(F.col("id").alias("social_profile_id"), "network", "username")
    handles = known.select(key, "social_profile_id").distinct().join(p, "social_profile_id") \
        .join(followers, "social_profile_id", "left").groupBy(key) \
        .agg(_sorted_set("network").alias("networks"), _sorted_set("username").alias("usernames"),
             F.max("followers").alias("followers"))
    d = docs.select("id", "_id", F.explode_outer("emails").alias("email"))
    papers = known.select(key, "id").distinct().join(d, "id").groupBy(key) \
        .agg(F.count_distinct("_id").alias("documents"), _sorted_set("email").alias("emails"))
    contacts = mapped.select(key).unionByName(known.select(key)).distinct()
    for part in (mapped, handles, papers, contact_primary_location(bridge, docs)):
        contacts = contacts.join(part, key, "left")
    none = F.array().cast("array<string>")
    return contacts.select(
        key, F.coalesce("product_contacts", F.lit(0)).cast("bigint").alias("product_contacts"),
        *[F.coalesce(c, none).alias(c) for c in ("networks", "usernames", "emails")],
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), "followers",
        "city", "country", "state", "original_location")


def contact_master_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the records as ``contact_master`` in ``out_dir``, replacing the previous table."""
    cat = Catalog(spark, root)
    out = out_dir or new_run_folder(spark, "contact_master_table")
    master = contact_master(cat.contact_mapping(), cat.contact_social_profile(), cat.social_profile(),
                            cat.auxiliary_profile(), cat.contact_profiles())
    return publish(master, ParquetTarget(f"{out}/contact_master"), f"{out}/staging")


def sync_contacts(mapping: DataFrame, target: ParquetTarget | JdbcTarget, profiles: DataFrame, aux: DataFrame,
                  docs: DataFrame, run_folder: str) -> DataFrame:
    """Profile and link all sources, stage locations, update the bridge table and report.

    ``target`` is the bridge table, which is read, updated and published; the
    other sources may come from a database, files or a document store. The
    staged locations, the published copy and the report (``metric``, ``value``)
    stay in ``run_folder``. Called again with the folder of a run that stopped
    while it replaced the target, it completes that replacement first.
    """
    spark = docs.sparkSession
    finish_publish(spark, target, f"{run_folder}/publish")
    bridge = target.read(spark)
    sources = inventory({"contact_mapping": mapping, "contact_social_profile": bridge, "social_profile": profiles,
                         "auxiliary_profile": aux, "contact_profiles": docs}).collect()
    for s in sources:
        log.info("%s: %d rows, %d columns: %s", s.source, s.row_count, s.column_count, s.column_names)
    metrics = {f"rows_{s.source}": s.row_count for s in sources}
    metrics["linked_rows"] = linked_profile_count(mapping, bridge, profiles, docs).first()[0]

    staged = stage(location_candidates(docs).select(
        F.col("userName").alias("social_profile_user_name"), "pos", F.col("_id").alias("doc_id"), "updatedAt",
        *LOCATION_COLUMNS, first_element_text()), f"{run_folder}/staging")
    winners = stage(staged_winners(staged), f"{run_folder}/winners")
    metrics["staged_rows"], metrics["staged_names"] = staged.count(), winners.count()
    matched = F.col("_w").isNotNull()
    metrics["matched_rows"], metrics["changed_rows"] = with_winner(bridge, winners) \
        .agg(F.count_if(matched), F.count_if(matched & ~unchanged())).first()
    metrics["published_rows"] = publish(apply_winners(bridge, winners), target, f"{run_folder}/publish").count()
    return stage(spark.createDataFrame(list(metrics.items()), "metric string, value bigint"), f"{run_folder}/report")
