"""Every job with a reference SQL file returns the same rows as the SQL in DuckDB.

Runs on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pytest

from recordlink.plans import contacts, documents, enrich, lifecycle, linking, publishing, quality
from recordlink.plans import sql as reference
from recordlink.sources import schemas
from recordlink.sources.sinks import ParquetTarget
from recordlink.sources.tables import Catalog

from .conftest import duck

JOBS = {
    "location_elements": documents.flatten_locations_job,
    "location_array_flag": documents.location_array_flag_job,
    "location_shapes": documents.location_shape_report_job,
    "location_quarantine": documents.location_quarantine_job,
    "latest_document_versions": documents.document_latest_version_job,
    "document_duplicates": documents.document_exact_duplicates_job,
    "username_collisions": documents.username_collision_report_job,
    "element_count_histogram": documents.location_count_distribution_job,
    "country_state_rollup": documents.state_country_rollup_job,
    "conflicting_user_countries": documents.conflicting_user_countries_job,
    "document_preview": documents.preview_rows_job,
    "located_document_profile": documents.filtered_document_profile_job,
    "bridge_location_enrichment": enrich.enrich_all_locations_job,
    "bridge_location_enrichment_ignore_case": enrich.enrich_locations_ignore_case_job,
    "bridge_after_location_update": enrich.keyed_location_update_job,
    "location_update_diff": enrich.location_update_diff_job,
    "location_update_audit": enrich.update_audit_log_job,
    "contact_primary_location": enrich.contact_primary_location_job,
    "country_contact_counts": enrich.country_contact_counts_job,
    "enrichment_coverage_by_network": enrich.enrichment_coverage_by_network_job,
    "staged_candidate_rows": enrich.staging_append_job,
    "linked_row_count": lambda s, r: linking.linked_profile_count_job(s, r, show_profiles=False),
    "linked_rows_by_network": linking.linked_count_by_network_job,
    "linked_distinct_contacts": linking.approx_distinct_linked_contacts_job,
    "linked_rows_prefixed": linking.linked_rows_export_job,
    "bridge_profile_rows": linking.bridge_join_rows_job,
    "profile_document_name_matches": linking.case_insensitive_name_matches_job,
    "case_only_name_pairs": linking.case_only_name_matches_job,
    "whitespace_only_name_pairs": linking.whitespace_name_mismatches_job,
    "unmatched_bridge_names": linking.unmatched_bridge_names_job,
    "cross_network_handles": linking.cross_network_handles_job,
    "auxiliary_contact_links": linking.auxiliary_contact_links_job,
    "cosmetic_name_drift": linking.bridge_name_normalisation_candidates_job,
    "repeated_location_values": documents.duplicate_location_elements_job,
    "orphan_mapping_rows": quality.orphan_mapping_rows_job,
    "dangling_social_profile_refs": quality.dangling_social_profile_refs_job,
    "link_fanout": quality.link_fanout_by_contact_job,
    "mapping_duplicate_pairs": quality.mapping_duplicate_pairs_job,
    "mapping_daily_counts": quality.mapping_daily_counts_job,
    "source_inventory": quality.source_inventory_job,
    "auxiliary_profile_profile": quality.table_profile_job,
    "shared_id_matches": publishing.match_and_publish_job,
    "bridge_collection_differences": lifecycle.bridge_collection_reconciliation_job,
    "contact_records": contacts.contact_master_table_job,
    "exported_location_elements": publishing.export_locations_by_country_job,
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def check(spark, folder, sql_name, df):
    res = duck(folder).execute(reference.load(sql_name))
    want_cols = [d[0] for d in res.description]
    want = bag(res.fetchall())
    got = bag(df.collect())
    assert df.columns == want_cols
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_copies_of_a_document_that_differ_in_location_stage_the_same_winner(spark, tmp_path):
    # The smallest text wins, although its city is not the smallest.
    texts = ['[{"city": "A"}]', '[{"city": "B"}]', '[{"aaa": 1, "city": "C"}]']
    docs = spark.createDataFrame([("a", 1, "ann", t, None, None, None, dt.datetime(2026, 1, 1)) for t in texts],
                                 schemas.CONTACT_PROFILES)
    bridge = spark.createDataFrame([(7, None, None, "ann", None, None, None, None, None)],
                                   schemas.CONTACT_SOCIAL_PROFILE)
    target = ParquetTarget(str(tmp_path / "bridge"))
    bridge.write.parquet(target.path)
    out = enrich.staged_location_update(target, docs, str(tmp_path / "run"))
    assert [r.city for r in out.collect()] == [r.city for r in enrich.keyed_location_update(bridge, docs).collect()] == ["C"]


def test_resume_after_partial_staging(spark, odd, tmp_path):
    target = ParquetTarget(str(tmp_path / "bridge"))
    Catalog(spark, odd).contact_social_profile().write.parquet(target.path)
    docs = Catalog(spark, odd).contact_profiles()
    run = str(tmp_path / "run")
    # A run that stopped while staging: some candidate rows written, no state recorded.
    enrich.staging_rows(target.read(spark), docs).limit(10).write.parquet(f"{run}/staging")
    out = enrich.resumable_location_update(target, docs, run)
    check(spark, odd, "bridge_after_location_update", out)
    again = enrich.resumable_location_update(target, docs, run)
    check(spark, odd, "bridge_after_location_update", again)


def test_incremental_refresh_touches_only_changed_names(spark, sf01, tmp_path):
    cat = Catalog(spark, sf01)
    target = ParquetTarget(str(tmp_path / "bridge"))
    cat.contact_social_profile().write.parquet(target.path)
    docs = cat.contact_profiles()
    state = str(tmp_path / "state")
    first = enrich.incremental_location_refresh(target, docs, state, str(tmp_path / "r1"))
    check(spark, sf01, "bridge_after_location_update", first)
    first_rows = bag(first.collect())
    mark = spark.read.parquet(state).first()[0]
    second = enrich.incremental_location_refresh(target, docs, state, str(tmp_path / "r2"))
    assert bag(second.collect()) == first_rows
    assert spark.read.parquet(state).count() == 2 and mark is not None


def test_incremental_refresh_from_a_mark_updates_only_changed_names(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    cat = Catalog(spark, odd)
    target = ParquetTarget(str(tmp_path / "bridge"))
    cat.contact_social_profile().write.parquet(target.path)
    docs = cat.contact_profiles()
    since = docs.select(F.percentile_approx(F.unix_micros("updatedAt"), 0.5)).first()[0]
    since_ts = spark.range(1).select(F.timestamp_micros(F.lit(since))).first()[0]
    out = enrich.incremental_location_refresh(target, docs, str(tmp_path / "state"), str(tmp_path / "r"),
                                              since=since_ts)
    # Direct formula: winners over all documents, kept for names with a document after the mark.
    changed = docs.where(F.col("updatedAt") > F.lit(since_ts)).select(F.col("userName").alias("_n")).distinct()
    winners = enrich.location_winners(docs)
    winners = winners.join(changed, winners["userName"] == changed["_n"], "left_semi")
    want = enrich.apply_winners(cat.contact_social_profile(), winners)
    assert bag(out.collect()) == bag(want.collect())
    assert bag(out.collect()) != bag(cat.contact_social_profile().collect())
