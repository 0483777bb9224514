"""Stream jobs give the same result however the feed is cut and ordered, and whatever late deliveries correct."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from recordlink.sources.sinks import BucketedTarget
from recordlink.streaming import changes, profiles

SCHEMA = ("resume_token string, op string, doc_id string, userName string, location string, "
          "cluster_time timestamp, received_at timestamp")
START = dt.datetime(2026, 1, 1)
DAY = dt.timedelta(days=1)


def deliveries():
    """Made-up events. Some tokens are delivered again with other values, and the earliest delivery counts."""
    draw, rows = random.Random(8), []
    for i in range(90):
        when = START + DAY * draw.choice([0.01, 0.3, 1, 40, 95, 200, 290]) + dt.timedelta(minutes=i)
        for _ in range(draw.choice([1, 1, 2])):
            op = draw.choice(["insert", "update", "update", "replace", "delete"])
            gone = op == "delete"
            rows.append((f"t{i:02}", op, f"d{draw.randrange(12)}", None if gone else draw.choice(["ann", "bob", None]),
                         None if gone else draw.choice(['[{"city":"A"}]', '[{"city":"B"},{}]', "x", None]),
                         when, START + DAY * draw.randrange(300, 400) + dt.timedelta(seconds=len(rows))))
    return rows


def earliest(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[6]):
        first.setdefault(r[0], r)
    return sorted(first.values(), key=lambda r: (r[5], r[0]))


def states_and_events(rows):
    """Per document, its events in order with the state after each."""
    found, state = defaultdict(list), {}
    for token, op, doc, user, location, when, _ in earliest(rows):
        old = state.get(doc, (None, None))
        keep = op == "update"
        state[doc] = (user if user is not None or not keep else old[0],
                      location if location is not None or not keep else old[1])
        found[doc].append((when, op, *state[doc]))
    return found


def expected(rows):
    bursts, alerts, states = [], [], []
    now = max(r[5] for r in earliest(rows))
    for doc, events in states_and_events(rows).items():
        burst = []
        for i, event in enumerate(events):
            following = events[i + 1][0] if i + 1 < len(events) else None
            burst.append(event)
            if following is None or following - event[0] > DAY:
                bursts.append((doc, burst[0][0], event[0], len(burst), event[2], event[3], event[1] != "delete"))
                burst = []
            if event[1] != "delete" and (following is None or following - event[0] >= 90 * DAY) and now - event[0] >= 90 * DAY:
                alerts.append((doc, event[2], event[0], event[0] + 90 * DAY))
        if events[-1][1] != "delete":
            states.append((doc, *events[-1][2:], events[-1][0], len(events)))
    return bursts, alerts, states


@pytest.mark.parametrize("order", ["at once", "in six parts", "latest delivery first"])
def test_order_and_batches_do_not_matter(spark, tmp_path, order):
    rows = deliveries()
    files = [rows] if order == "at once" else [sorted(rows, key=lambda r: r[6], reverse="first" in order)[i::6] for i in range(6)]
    if order == "latest delivery first":
        ordered = sorted(rows, key=lambda r: r[6], reverse=True)
        files = [ordered[i:i + len(rows) // 3 + 1] for i in range(0, len(rows), len(rows) // 3 + 1)]
    for i, part in enumerate(files):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"s{i}"))

    def feed():
        return changes.read_change_feed(spark, str(tmp_path / "in" / "*"), max_files_per_trigger=1)

    def same(df, want):
        assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, want))

    bursts, alerts, states = expected(rows)
    assert bursts and alerts and states
    same(profiles.change_burst_summary(feed(), str(tmp_path / "bursts")), bursts)
    same(profiles.stale_profile_alerts(feed(), str(tmp_path / "alerts")), alerts)
    same(changes.stream_document_latest_state(feed(), str(tmp_path / "state")), states)

    hours, elements = defaultdict(int), 0
    for _, op, _, _, location, when, _ in earliest(rows):
        hours[when.replace(minute=0, second=0, microsecond=0), op] += 1
        elements += {'[{"city":"A"}]': 1, '[{"city":"B"},{}]': 2}.get(location, 0)
    same(changes.stream_changes_per_hour(feed(), str(tmp_path / "hours")), [(*key, n) for key, n in hours.items()])
    assert changes.stream_location_flatten(feed(), str(tmp_path / "flat")).count() == elements

    columns = "id long, social_profile_user_name string, city string, country string, state string, original_location string"
    bridge = spark.createDataFrame([(1, "ann", "old", None, None, None), (2, "bob", "old", None, None, None)], columns)
    winners = {}
    for doc, user, location, when, _ in sorted(states, key=lambda s: (-s[3].timestamp(), s[0])):
        if location and location[0] == "[":
            winners.setdefault(user, location[10])
    target = BucketedTarget(str(tmp_path / "t"), "social_profile_user_name", 4)
    upserted = changes.stream_location_upsert(feed(), bridge, target, str(tmp_path / "upsert"))
    assert {r.social_profile_user_name: r.city for r in upserted.collect()} == {n: winners.get(n, "old") for n in ("ann", "bob")}
