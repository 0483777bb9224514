"""Deleted documents that came back under a new id, against SQL on the test tables and on made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from recordlink.plans import recreated
from recordlink.plans import sql as reference
from recordlink.sources import schemas
from recordlink.sources.tables import Catalog

from .conftest import duck


def _rows(df):
    return sorted(tuple(None if v is None else str(v).replace("+00:00", "") for v in row) for row in df)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_recreated_documents_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = recreated.recreated_profile_links_job(spark, folder).selectExpr(
        "delete_token", "old_doc_id", "unix_micros(deleted_at)", "new_doc_id", "unix_micros(created_at)", "bridge_id")
    want = duck(folder).execute(
        "SELECT delete_token, old_doc_id, epoch_us(deleted_at), new_doc_id, epoch_us(created_at), bridge_id "
        f"FROM ({reference.load('recreated_documents')})").fetchall()
    assert _rows(found.collect()) == _rows(want)


def test_many_events_of_few_names(spark, sf001, tmp_path):
    """Made-up events in which documents are deleted and created again under their own and other ids."""
    draw = random.Random(5)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        at = start + dt.timedelta(minutes=draw.randrange(300))
        op = draw.choice(["insert", "insert", "delete", "update"])
        name = None if op == "delete" else draw.choice(["Ann", "ann", "bob", None])
        rows.append((f"{draw.randrange(10 ** 6):06d}-{i}", op, f"d{draw.randrange(4)}", name, None, at, at))
    feed = spark.createDataFrame(rows, "resume_token string, op string, doc_id string, userName string, location string, "
                                       "cluster_time timestamp, received_at timestamp").select(*schemas.PROFILE_CHANGES.names)
    feed.write.parquet(f"{tmp_path}/feed")
    con = duck(sf001)
    con.execute(f"CREATE OR REPLACE VIEW profile_changes AS SELECT * FROM read_parquet('{tmp_path}/feed/*.parquet')")
    want = con.execute(f"SELECT delete_token, new_doc_id FROM ({reference.load('recreated_documents')})").fetchall()
    found = recreated.recreated_profile_links(Catalog(spark, sf001).contact_profiles(), feed)
    assert len(want) > 50
    assert _rows(found.select("delete_token", "new_doc_id").collect()) == _rows(want)
