"""Keyed updates: literal cases and properties."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlink.operators.update import DuplicateUpdateKeyError, first_per_key, keyed_update

TARGET = "id bigint, name string, city string, segment string"
UPDATES = "name string, city string, pos int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_matched_null_replaces_value(spark):
    t = spark.createDataFrame([(1, "ann", "old", "s")], TARGET)
    u = spark.createDataFrame([("ann", None, 0)], UPDATES)
    assert _rows(keyed_update(t, u, "name", "name", ["city"])) == [(1, "ann", None, "s")]


def test_unmatched_keys_insert_nothing_and_other_rows_stay(spark):
    t = spark.createDataFrame([(1, "ann", "old", "s"), (2, None, "keep", "t")], TARGET)
    u = spark.createDataFrame([("bob", "new", 0)], UPDATES)
    assert _rows(keyed_update(t, u, "name", "name", ["city"])) == [(1, "ann", "old", "s"), (2, None, "keep", "t")]


def test_several_target_rows_with_one_key_all_change(spark):
    t = spark.createDataFrame([(1, "ann", "a", "s"), (2, "ann", "b", "t")], TARGET)
    u = spark.createDataFrame([("ann", "new", 0)], UPDATES)
    assert [r.city for r in keyed_update(t, u, "name", "name", ["city"]).collect()] == ["new", "new"]


def test_several_updates_for_one_key(spark):
    t = spark.createDataFrame([(1, "ann", "a", "s")], TARGET)
    u = spark.createDataFrame([("ann", "second", 1), ("ann", "first", 0)], UPDATES)
    with pytest.raises(DuplicateUpdateKeyError):
        keyed_update(t, u, "name", "name", ["city"])
    out = keyed_update(t, u, "name", "name", ["city"], order=[F.col("pos")])
    assert _rows(out) == [(1, "ann", "first", "s")]


def test_clear_missing(spark):
    t = spark.createDataFrame([(1, "ann", "a", "s"), (2, "bob", "b", "t"), (3, None, "c", "u")], TARGET)
    u = spark.createDataFrame([("ann", "new", 0)], UPDATES)
    out = keyed_update(t, u, "name", "name", ["city"], clear_missing=True)
    assert _rows(out) == [(1, "ann", "new", "s"), (2, "bob", None, "t"), (3, None, "c", "u")]


def test_first_per_key_is_a_partial_aggregate(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, "z")], "k string, o int, v string")
    out = first_per_key(df, ["k"], [F.col("o")], ["v"])
    assert _rows(out) == [("a", "y"), ("b", "z")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


names = st.sampled_from(["ann", "Ann", "bob", None])
target_rows = st.lists(st.tuples(names, st.sampled_from(["x", "y", None])), max_size=12)
update_rows = st.lists(st.tuples(names, st.sampled_from(["p", "q", None]), st.integers(0, 3)), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows, update_rows)
def test_update_properties(spark, trows, urows):
    t = spark.createDataFrame([(i, n, c, "seg") for i, (n, c) in enumerate(trows)], TARGET)
    u = spark.createDataFrame(urows, UPDATES)
    order = [F.col("pos"), F.col("city")]
    once = keyed_update(t, u, "name", "name", ["city"], order=order)
    twice = keyed_update(once, u, "name", "name", ["city"], order=order)
    assert once.columns == t.columns
    got = _rows(once)
    assert len(got) == len(trows)
    assert got == _rows(twice)
    # brute force: first update by (pos, city) per exact name
    best = {}
    for n, c, p in urows:
        if n is None:
            continue
        key = (p, "" if c is None else "\x01" + c)
        if n not in best or key < best[n][0]:
            best[n] = (key, c)
    expected = sorted((i, n, best[n][1] if n in best else c, "seg") for i, (n, c) in enumerate(trows))
    assert got == expected
    assert _rows(keyed_update(t.repartition(3), u.repartition(2), "name", "name", ["city"], order=order)) == got
