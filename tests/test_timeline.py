"""Order, as-of values and span minima of large groups, and locations at a past time, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from recordlink.functions.location import LOCATION_COLUMNS
from recordlink.operators.timeline import latest_before, least_at_each_position, number_in_order
from recordlink.plans import lifecycle
from recordlink.sources.tables import Catalog

HOUR = 3_600_000_000


def test_numbers_follow_time_and_ties(spark):
    draw = random.Random(2)
    rows = [(draw.choice("aaab"), draw.randrange(5 * HOUR) if i % 3 else 7, i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, i int")
    groups = defaultdict(list)
    for k, t, i in rows:
        groups[k].append((t, i))
    want = {(k, t, i, at, len(g)) for k, g in groups.items() for at, (t, i) in enumerate(sorted(g))}
    assert {tuple(r) for r in number_in_order(df, ["k"], "t", ["i"], "at", "n").collect()} == want


def test_the_latest_earlier_event_counts(spark):
    draw = random.Random(3)
    events = [(draw.choice([1, 1, 1, 2]), draw.randrange(40) * HOUR // 4, i, f"s{i}") for i in range(60)]
    rows = [(draw.choice([1, 1, 2, 3, None]), draw.choice([None, *(x * HOUR // 4 for x in range(44))]), i) for i in range(300)]
    found = latest_before(spark.createDataFrame(rows, "k long, t long, i int"),
                          spark.createDataFrame(events, "k long, t long, o int, state string"), "k", "t", "o", "state").collect()
    assert len(found) == len(rows)
    for k, t, i, state in found:
        earlier = [e[1:] for e in events if e[0] == k and t is not None and e[1] <= t]
        assert state == (max(earlier)[2] if earlier else None)


def test_least_value_of_the_spans_over_a_position(spark):
    draw = random.Random(4)
    sizes = {"a": 1, "b": 2, "c": 37, "d": 64}
    spans = []
    for i in range(120):
        k = draw.choice("abcd")
        first = draw.randrange(sizes[k])
        spans.append((k, first, draw.randint(first + 1, sizes[k]), sizes[k], draw.randrange(1000)))
    positions = [(k, p, n) for k, n in sizes.items() for p in range(n)]
    found = {(r.k, r.position): r.v for r in least_at_each_position(
        spark.createDataFrame(spans, "k string, first long, past long, size long, v int"),
        spark.createDataFrame(positions, "k string, position long, size long"), "k", "v").collect()}
    over = {(k, p): [v for key, first, past, _, v in spans if key == k and first <= p < past] for k, p, _ in positions}
    assert found == {at: min(values) for at, values in over.items() if values}


def test_location_at_mapping_time(spark, odd):
    cat = Catalog(spark, odd)
    history = defaultdict(list)
    for r in lifecycle.bridge_location_history_job(spark, odd).collect():
        history[r.id].append((r.change_no, r.changed_at, tuple(r[f"new_{c}"] for c in LOCATION_COLUMNS)))
    rows = defaultdict(list)
    for r in cat.contact_social_profile().collect():
        rows[r.enriched_contact_id].append(r)
    want = []
    for m in cat.contact_mapping().collect():
        found = rows[m.enriched_contact_id] if m.enriched_contact_id is not None else []
        if not found:
            want.append((m.id, *[None] * 6))
        for b in found:
            state = (None,) * 5
            if m.created_at is not None:
                earlier = [h for h in history[b.id] if h[1] <= m.created_at]
                number, _, values = max(earlier) if earlier else (0, None, tuple(b[c] for c in LOCATION_COLUMNS))
                state = (number, *values)
            want.append((m.id, b.id, *state))
    found = lifecycle.location_at_mapping_time_job(spark, odd)
    assert found.columns == ["mapping_id", "bridge_id", "change_no", *LOCATION_COLUMNS]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert any(w[2] for w in want)
