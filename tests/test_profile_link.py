"""Profiles, previews, prefixed joins."""

from __future__ import annotations

from recordlink.operators.link import link, prefix_columns
from recordlink.operators.profile import inventory, null_profile, preview, profile


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert tuple(profile(df).first()) == (0, 2, "a, b")


def test_profile_counts_repeated_and_null_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, "x")], "a int, B string")
    assert tuple(profile(df).first()) == (3, 2, "a, B")


def test_inventory_one_row_per_source(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([], "y string, z string")
    rows = [tuple(r) for r in inventory({"a": a, "b": b}).collect()]
    assert sorted(rows) == [("a", 1, 1, "x"), ("b", 0, 2, "y, z")]


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", [], None), (None, None, (None,))], "s string, l array<int>, st struct<f:int>")
    rows = {r.column_name: (r.rows, r.nulls) for r in null_profile("t", df).collect()}
    assert rows == {"s": (2, 1), "l": (2, 1), "st": (2, 1)}


def test_prefix_columns_never_collides(spark):
    df = spark.createDataFrame([(1, 2)], "id bigint, sp_id bigint")
    assert prefix_columns(df, "sp_").columns == ["sp_id", "sp_sp_id"]


def test_exact_and_case_insensitive_links(spark):
    left = spark.createDataFrame([(1, "ann"), (2, "Ann"), (3, None)], "id int, name string")
    right = spark.createDataFrame([("ann",), ("ANN",), ("ann ",), (None,)], "user string")
    exact = link(left, right, "name", "user", how="inner")
    assert sorted((r.id, r.user) for r in exact.collect()) == [(1, "ann")]
    ci = link(left, right, "name", "user", how="inner", ignore_case=True)
    assert sorted((r.id, r.user) for r in ci.collect()) == [(1, "ANN"), (1, "ann"), (2, "ANN"), (2, "ann")]
    kept = link(left, right, "name", "user", how="left")
    assert kept.count() == 3


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r.k for r in preview(df.repartition(3), 2, ["k"]).collect()] == [1, 2]
