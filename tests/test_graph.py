"""Connected components against a union-find brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from recordlink.operators import graph
from recordlink.operators.graph import connected_components, star_edges
from recordlink.plans.graphs import contact_identity_clusters, contact_merge_components
from recordlink.sources.tables import Catalog


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40),
       st.lists(st.integers(0, 40), max_size=10))
def test_components_match_union_find(spark, edges, lonely):
    nodes = sorted({n for e in edges for n in e} | set(lonely))
    if not nodes:
        return
    ndf = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    edf = spark.createDataFrame(edges, "src bigint, dst bigint") if edges else \
        spark.createDataFrame([], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    expected = union_find(nodes, edges)
    assert got == {n: c for n, (c, _) in expected.items()}


def test_star_edges_link_each_member_to_group_minimum(spark):
    df = spark.createDataFrame([(5, "g"), (3, "g"), (9, "g"), (1, None), (None, "g")], "n bigint, g string")
    assert sorted(tuple(r) for r in star_edges(df, "n", "g").collect()) == [(5, 3), (9, 3)]


def test_merge_components_on_real_mapping(spark, sf001, odd):
    for folder in (sf001, odd):
        mapping = Catalog(spark, folder).contact_mapping()
        rows = mapping.select("contact_id", "enriched_contact_id").collect()
        contacts = sorted({r.contact_id for r in rows if r.contact_id is not None})
        by_ec = {}
        for r in rows:
            if r.contact_id is not None and r.enriched_contact_id is not None:
                by_ec.setdefault(r.enriched_contact_id, []).append(r.contact_id)
        edges = [(m[0], x) for m in by_ec.values() for x in m[1:]]
        expected = union_find(contacts, edges)
        got = {r.contact_id: (r.component_id, r.component_size)
               for r in contact_merge_components(mapping).collect()}
        assert got == expected


def test_identity_clusters_on_real_bridge(spark, sf001):
    bridge = Catalog(spark, sf001).contact_social_profile()
    rows = bridge.collect()
    nodes = sorted({r.enriched_contact_id for r in rows if r.enriched_contact_id is not None})
    groups = {}
    for r in rows:
        if r.enriched_contact_id is None:
            continue
        if r.social_profile_id is not None:
            groups.setdefault(("p", r.social_profile_id), []).append(r.enriched_contact_id)
        if r.social_profile_user_name is not None:
            groups.setdefault(("n", r.social_profile_user_name.lower()), []).append(r.enriched_contact_id)
    edges = [(m[0], x) for m in groups.values() for x in m[1:]]
    expected = union_find(nodes, edges)
    got = {r.enriched_contact_id: (r.cluster_id, r.cluster_size)
           for r in contact_identity_clusters(bridge).collect()}
    assert got == expected


def test_large_groups_are_not_exchanged_by_their_key(spark, monkeypatch):
    monkeypatch.setattr(graph, "LARGE_GROUP", 50)
    rows = spark.range(400).select(F.col("id").alias("node"), F.when(F.col("id") < 300, 0).otherwise(F.col("id") % 10 + 1).alias("component"))
    sized = graph.with_component_size(rows)
    assert {(r["component"], r["size"]) for r in sized.collect()} == {(0, 300), *((i + 1, 10) for i in range(10))}
    assert sized.count() == 400
    # Rows of the large group meet its size without an exchange of their own.
    plan = sized.where("component = 0")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
