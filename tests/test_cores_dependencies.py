"""Contact cores and location dependencies against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from recordlink.functions.location import LOCATION_COLUMNS, location_elements
from recordlink.operators import graph
from recordlink.plans import documents, graphs, places
from recordlink.sources.tables import Catalog


def components(nodes, near):
    """Smallest node and members of each node's component."""
    found = {}
    for start in nodes:
        if start not in found:
            group, front = {start}, [start]
            while front:
                front = [m for n in front for m in near[n] if m in nodes and m not in group and not group.add(m)]
            found |= dict.fromkeys(group, group)
    return found


def test_contact_cores(spark):
    draw = random.Random(9)
    # Made up: two dense groups, a chain between them, and scattered links.
    links = {(c, e) for base in (0, 10) for c in range(base, base + 6) for e in range(base, base + 5) if draw.random() < 0.8}
    links |= {(5, 30), (31, 30), (31, 32), (10, 32)} | {(draw.randrange(40, 60), draw.randrange(40, 55)) for _ in range(25)}
    rows = [*links, *list(links)[:9], (70, None), (None, 3)]
    near = defaultdict(set)
    for c, e in links:
        near["c", c].add(("e", e))
        near["e", e].add(("c", c))
    core, k = {}, 0
    left = set(near)
    while left:
        weak = {n for n in left if len(near[n] & left) <= k}
        core |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    want = {(70, 0, 70, 1)}
    for k in set(core.values()):
        found = components({n for n in core if core[n] >= k}, near)
        for kind, c in (n for n in core if core[n] == k and n[0] == "c"):
            group = [i for side, i in found[kind, c] if side == "c"]
            want.add((c, k, min(group), len(group)))
    df = spark.createDataFrame(rows, "contact_id long, enriched_contact_id long")
    found = [tuple(r) for r in graphs.contact_cores(df).collect()]
    assert set(found) == want and len(found) == len(want) and len({w[1] for w in want}) > 2


def test_long_chains_are_peeled_in_few_steps(spark, monkeypatch):
    # Made up: a ring of three contacts, and a chain of 40 links that hangs from it.
    ring = [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 0)]
    chain = [(2 + (i + 1) // 2, 3 + i // 2) for i in range(40)]
    written, save = [], graph._saved
    monkeypatch.setattr(graph, "_saved", lambda df, folder: written.append(folder) or save(df, folder))
    links = spark.createDataFrame(ring + chain, "contact_id long, enriched_contact_id long").localCheckpoint()
    graph.bipartite_cores(links, "contact_id", "enriched_contact_id")
    assert len(written) < 15


def test_location_dependencies(spark, odd):
    docs = Catalog(spark, odd).contact_profiles()
    rows = location_elements(documents.document_latest_version(docs), ["_id"]).collect()
    want = set()
    for dependent in LOCATION_COLUMNS:
        others = [c for c in LOCATION_COLUMNS if c != dependent]
        for chosen in (x for n in (1, 2, 3) for x in combinations(others, n)):
            seen = defaultdict(Counter)
            for r in rows:
                if None not in (r[dependent], *(r[c] for c in chosen)):
                    seen[tuple(r[c] for c in chosen)][r[dependent]] += 1
            total = sum(sum(c.values()) for c in seen.values())
            want.add((",".join(chosen), dependent, total, len(seen), total - sum(max(c.values()) for c in seen.values())))
    found = places.location_dependencies_job(spark, odd).collect()
    assert len(found) == 28 and {tuple(r) for r in found} == want
