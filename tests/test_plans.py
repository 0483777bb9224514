"""Physical plans: filters reach the scan, columns are pruned, no Python or Cartesian steps."""

from __future__ import annotations

import pytest

from recordlink.plans import documents, enrich, linking, quality


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [documents.flatten_locations_job, documents.location_shape_report_job, enrich.enrich_all_locations_job,
        enrich.keyed_location_update_job, enrich.country_contact_counts_job, linking.linked_profile_count_job,
        linking.linked_rows_export_job, linking.case_insensitive_name_matches_job, linking.unmatched_bridge_names_job,
        quality.orphan_mapping_rows_job, quality.link_fanout_by_contact_job, documents.document_latest_version_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, job):
    kwargs = {"show_profiles": False} if job is linking.linked_profile_count_job else {}
    plan = physical(job(spark, sf001, **kwargs))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_not_null_filter_reaches_the_scan(spark, sf001):
    plan = physical(documents.location_array_flag_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(location)]" in plan


def test_link_count_reads_only_key_columns(spark, sf001):
    df = linking.linked_profile_count_job(spark, sf001, show_profiles=False)
    plan = physical(df)
    assert "ReadSchema: struct<userName:string,location:string>" in plan
    assert "ReadSchema: struct<enriched_contact_id:bigint>" in plan


def test_link_count_never_builds_the_fanned_out_rows(spark, sf001):
    df = linking.linked_profile_count_job(spark, sf001, show_profiles=False)
    plan = optimized(df)
    # mapping rows and document rows are counted per key before any join
    assert plan.count("Aggregate") >= 3


def test_winner_choice_is_an_aggregate_not_a_window(spark, sf001):
    assert "Window" not in physical(enrich.keyed_location_update_job(spark, sf001))
    assert "Window" not in physical(documents.document_latest_version_job(spark, sf001))


def test_json_parsed_once_per_document(spark, sf001):
    assert optimized(documents.flatten_locations_job(spark, sf001)).count("from_json") == 1


def test_name_matches_can_be_written_to_files(spark, odd, tmp_path):
    rows = linking.case_insensitive_name_matches_job(spark, odd)
    rows.write.parquet(f"{tmp_path}/matches")
    written = rows.sparkSession.read.parquet(f"{tmp_path}/matches")
    assert written.columns == ["social_profile_id", "username", "doc_id", "userName"]
    assert written.count() == rows.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
