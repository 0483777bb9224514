"""Estimates, NULL profiles and the one-name lookup against brute-force Python versions."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordlink.plans import documents, enrich, quality
from recordlink.sources import schemas
from recordlink.sources.tables import Catalog


class _Raw(str):
    """A JSON number kept as its source text."""


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def python_elements(text):
    """Location elements of one text by the parsing rules, or [] when it yields none."""
    def reject(constant):
        raise ValueError(constant)

    if text is None or not text.startswith("["):
        return []
    try:
        value = json.loads(text, parse_constant=reject, parse_int=_Raw, parse_float=_Raw)
    except ValueError:
        return []
    if not isinstance(value, list) or any(x is not None and not isinstance(x, dict) for x in value):
        return []
    return [{k: _text((x or {}).get(k)) for k in ("city", "country", "state", "default")} for x in value]


def docs_rows(folder):
    return pq.read_table(f"{folder}/contact_profiles.parquet", columns=["userName", "location"]).to_pylist()


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_users_per_country_within_five_percent(spark, folder):
    exact: dict[str, set] = {}
    for row in docs_rows(folder):
        if row["userName"] is None:
            continue
        for e in python_elements(row["location"]):
            if e["country"] is not None:
                exact.setdefault(e["country"], set()).add(row["userName"].lower())
    got = {r.country: r.approx_users for r in
           documents.approx_distinct_users_per_country_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, names in exact.items():
        assert abs(got[country] - len(names)) <= 0.05 * len(names), country


def test_top_usernames_within_stated_error(spark, folder):
    counts = Counter(r["userName"].lower() for r in docs_rows(folder) if r["userName"] is not None)
    total = sum(counts.values())
    rows = documents.approx_top_usernames_job(spark, folder).collect()
    assert len(rows) <= 20
    for r in rows:
        assert abs(r.approx_documents - counts[r.name_key]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[:20][-1]
    shown = {r.name_key for r in rows}
    assert all(k in shown for k, n in counts.items() if n > twentieth + 0.002 * total)


def test_location_count_quantiles_within_one_percent_of_rank(spark, folder):
    ns = sorted(n for n in (len(python_elements(r["location"])) for r in docs_rows(folder)) if n > 0)
    rows = documents.approx_location_count_quantiles_job(spark, folder).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        target = r.quantile * len(ns)
        ranks = [i for i, n in enumerate(ns) if n == r.value]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(ns), (r, target)


def test_null_profile_counts_match_parquet_metadata(spark, folder):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls)
           for r in quality.column_null_profile_job(spark, folder).collect()}
    want = {}
    for table in [*schemas.RELATIONAL_TABLES, schemas.COLLECTION]:
        data = pq.read_table(f"{folder}/{table}.parquet", columns=schemas.ALL_SCHEMAS[table].fieldNames())
        for name in data.column_names:
            want[(table, name)] = (data.num_rows, data.column(name).null_count)
    assert got == want


def test_user_name_lookup_is_exact_and_repeatable(spark):
    # Made-up bridge rows for the test.
    bridge = spark.createDataFrame(
        [(5, "ann"), (3, "ann"), (4, "Ann"), (1, " ann"), (2, None), (6, "bob")],
        "id bigint, social_profile_user_name string")
    assert [r.id for r in enrich.user_name_lookup(bridge, "ann").collect()] == [3]
    assert [r.id for r in enrich.user_name_lookup(bridge, "Ann").collect()] == [4]
    assert enrich.user_name_lookup(bridge, "carl").count() == 0
    assert enrich.user_name_lookup(bridge.where(F.col("id") != 3), "ann").first().id == 5


def test_user_name_lookup_over_the_tables(spark, sf01):
    bridge = Catalog(spark, sf01).contact_social_profile()
    name = bridge.where(F.col("social_profile_user_name").isNotNull()).orderBy(F.desc("id")) \
        .first().social_profile_user_name
    want = min(r.id for r in bridge.where(F.col("social_profile_user_name") == name).collect())
    got = enrich.user_name_lookup(bridge, name).collect()
    assert [r.id for r in got] == [want] and got[0].asDict() == bridge.where(F.col("id") == want).first().asDict()
