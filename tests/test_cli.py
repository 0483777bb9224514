"""The command line lists every job and writes a job's result as Parquet."""

from __future__ import annotations

from recordlink.__main__ import jobs, main
from recordlink.plans import documents


def test_jobs_are_found_by_name():
    found = jobs()
    assert {"flatten_locations", "linked_profile_count", "stream_change_dedup",
            "contact_merge_components", "keyed_location_update"} <= set(found)
    assert all(not name.endswith("_job") for name in found)


def test_list_prints_the_jobs(capsys):
    assert main(["--list"]) == 0
    assert "enrich_all_locations" in capsys.readouterr().out.split()


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["flatten_locations", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == documents.flatten_locations_job(spark, sf001).count()
