"""Readers, slicing, staging and publishing."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlink.sources import schemas
from recordlink.sources.sinks import JdbcTarget, ParquetTarget, PublishError, append_rows, publish, write_partitioned
from recordlink.sources.tables import Catalog, read_documents, slice_predicates


@settings(max_examples=40, deadline=None)
@given(st.integers(-50, 50), st.integers(0, 100), st.integers(1, 12),
       st.lists(st.one_of(st.none(), st.integers(-200, 200)), max_size=30))
def test_slices_cover_every_value_exactly_once(lower, width, slices, values):
    preds = slice_predicates("k", lower, lower + width, slices)
    for v in values:
        hits = 0
        for p in preds:
            expr = p.replace('"k"', "v")
            if v is None:
                hits += expr.endswith("IS NULL")
            elif not expr.endswith("IS NULL"):
                expr = expr.replace("IS NOT NULL", "is not None").replace(" AND ", " and ")
                hits += bool(eval(expr, {"v": v}))
        assert hits == 1, (v, preds)


def test_slices_read_whole_table(spark, sf001):
    df = Catalog(spark, sf001).contact_mapping()
    preds = slice_predicates("id", 100, 900, 4)
    parts = [df.where(p.replace('"id"', "id")) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert Counter(map(tuple, union.collect())) == Counter(map(tuple, df.collect()))


def test_documents_keep_location_as_text(spark, tmp_path):
    # Made-up documents for the test: location stored as an array, an object, text, or missing.
    docs = [
        {"_id": "a", "userName": "ann", "location": [{"city": "A"}]},
        {"_id": "b", "userName": "bob", "location": {"city": "B"}},
        {"_id": "c", "userName": "cy", "location": " [x", "extra": 1},
        {"_id": "d", "userName": "di"},
    ]
    path = tmp_path / "docs.jsonl"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    df = read_documents(spark, str(path), fmt="json")
    assert df.columns == [f.name for f in schemas.CONTACT_PROFILES.fields]
    got = {r["_id"]: r["location"] for r in df.collect()}
    assert json.loads(got["a"]) == [{"city": "A"}]
    assert json.loads(got["b"]) == {"city": "B"}
    assert got["c"] == " [x"
    assert got["d"] is None


def test_document_scan_of_export_equals_input(spark, sf01):
    df = Catalog(spark, sf01).contact_profiles()
    raw = spark.read.parquet(f"{sf01}/contact_profiles.parquet")
    assert Counter(map(repr, df.collect())) == Counter(map(repr, raw.select(*df.columns).collect()))


def test_publish_result_computed_from_its_own_target(spark, sf001, tmp_path):
    src = Catalog(spark, sf001).contact_social_profile()
    target = ParquetTarget(str(tmp_path / "target"))
    src.write.parquet(target.path)
    before = {r.id: r for r in target.read(spark).collect()}
    after = publish(target.read(spark).withColumn("city", F.upper("city")), target, str(tmp_path / "staging"))
    rows = {r.id: r for r in after.collect()}
    assert rows.keys() == before.keys() and after.columns == src.columns
    assert all(rows[i].city == (None if b.city is None else b.city.upper()) for i, b in before.items())


def test_failed_publish_keeps_staging_and_names_it(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    bad = JdbcTarget("jdbc:nosuchdriver://nowhere", "t", {})
    staging = str(tmp_path / "staging")
    with pytest.raises(PublishError) as err:
        publish(df, bad, staging)
    assert staging in str(err.value)
    assert spark.read.parquet(staging).count() == 1


def test_append_twice_doubles(spark, tmp_path):
    df = spark.createDataFrame([(i,) for i in range(5)], "i int")
    target = ParquetTarget(str(tmp_path / "staging"))
    append_rows(df, target)
    append_rows(df, target)
    assert target.read(spark).count() == 10


def test_partitioned_export_round_trip_keeps_null_partition(spark, tmp_path):
    df = spark.createDataFrame([("a", "X"), ("b", None), ("c", "Ñorada/ß")], "k string, country string")
    back = write_partitioned(df, str(tmp_path / "out"), "country")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    again = write_partitioned(df.limit(1), str(tmp_path / "out"), "country")
    assert again.count() == 1


def test_read_table_applies_declared_schema(spark, sf001):
    from recordlink.sources.tables import ddl, read_table
    df = read_table(spark, sf001, "contact_mapping")
    assert df.schema == schemas.CONTACT_MAPPING
    assert ddl(schemas.CONTACT_MAPPING) == \
        "`id` bigint, `contact_id` bigint, `enriched_contact_id` bigint, `created_at` timestamp"


def test_read_table_routes_jdbc_urls_to_sliced_reads(spark, monkeypatch):
    from recordlink.sources import tables
    seen = {}

    def fake(spark_, url, table, **kw):
        seen.update(url=url, table=table, **kw)
        return "frame"

    monkeypatch.setattr(tables, "read_jdbc_table", fake)
    out = tables.read_table(spark, "jdbc:postgresql://db/contacts", "social_profile",
                            partition_column="id", lower_bound=1, upper_bound=100, num_partitions=4)
    assert out == "frame" and seen["partition_column"] == "id" and seen["num_partitions"] == 4
    assert seen["custom_schema"].startswith("`id` bigint, `network` string")


def test_shuffle_partitions_follow_input_size():
    from recordlink.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 2**40) == 409600
    assert shuffle_partitions_for(10 * 2**30, partition_bytes=2**30, minimum=1) == 10


def test_a_database_target_is_read_in_slices(monkeypatch):
    seen = {}

    class Reader:
        def jdbc(self, url, table, **options):
            seen.update(options, table=table)

    class Session:
        read = Reader()

    slices = {"partition_column": "id", "lower_bound": 0, "upper_bound": 300, "num_partitions": 3}
    JdbcTarget("jdbc:postgresql://db/contacts", "bridge", {"user": "u"}, slices).read(Session())
    assert len(seen["predicates"]) == 4 and seen["properties"] == {"user": "u"}  # three slices and the NULLs
    JdbcTarget("jdbc:postgresql://db/contacts", "whole", {}).read(Session())
    assert seen["table"] == "whole"
