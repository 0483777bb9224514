"""Enrichment keeps every bridge row: a property test against a brute-force Python join."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordlink.plans.enrich import enrich_locations

NAMES = st.sampled_from([None, "ann", "Ann", "bob", " bob"])
LOCATIONS = st.sampled_from([
    None, "", "Paris", "[]", "[{}]", "[null]", '[{"city":"A"}]',
    '[{"city":"A"},{"city":"B","country":"C"}]', '[{"city":"A"}][{"city":"B"}]', ' [{"city":"A"}]',
])


def _elements(location):
    # The parsing rules for the locations above, written out by hand.
    table = {
        "[{}]": [(None, None, None, None)],
        "[null]": [(None, None, None, None)],
        '[{"city":"A"}]': [("A", None, None, None)],
        '[{"city":"A"},{"city":"B","country":"C"}]': [("A", None, None, None), ("B", "C", None, None)],
    }
    return table.get(location, [])


def brute_force(bridge, docs, ignore_case):
    def key(name):
        return None if name is None else (name.lower() if ignore_case else name)

    out = Counter()
    for bid, name in bridge:
        hits = [e for _, dname, loc in docs if key(name) is not None and key(dname) == key(name)
                for e in _elements(loc)]
        for e in hits or [(None, None, None, None)]:
            out[(bid, *e)] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NAMES, max_size=6), st.lists(st.tuples(NAMES, LOCATIONS), max_size=8), st.booleans())
def test_every_bridge_row_kept_once_per_match(spark, bridge_names, doc_rows, ignore_case):
    bridge = [(i, n) for i, n in enumerate(bridge_names)]
    docs = [(f"d{i}", n, loc) for i, (n, loc) in enumerate(doc_rows)]
    b = spark.createDataFrame(bridge, "id bigint, social_profile_user_name string")
    d = spark.createDataFrame([(i, 0, n, loc) for i, n, loc in docs],
                              "_id string, id bigint, userName string, location string")
    got = Counter(tuple(r) for r in enrich_locations(b, d, ignore_case=ignore_case).collect())
    assert got == brute_force(bridge, docs, ignore_case)
