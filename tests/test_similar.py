"""Similar sets and similar display names against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from recordlink.operators import similar
from recordlink.operators.similar import similar_pairs
from recordlink.plans import partners
from recordlink.sources.tables import Catalog


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_pairs_are_those_of_comparing_all(spark, tmp_path, threshold):
    draw = random.Random(6)
    # One element is in nearly every set, and the sizes differ widely.
    sets = {i: {0, *draw.choices(range(1, 12), k=draw.randrange(1, 14))} if i % 9 else set(draw.choices(range(9), k=i % 4))
            for i in range(120)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id int, elements array<int>")
    found = sorted(tuple(r) for r in similar_pairs(df, threshold, str(tmp_path)).collect())
    want = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b and sets[a] & sets[b]]
    assert found == sorted(w for w in want if w[2] >= threshold)


def test_similar_display_names(spark, odd):
    space = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
    names = Counter(r.display_name.strip(space).lower() for r in Catalog(spark, odd).social_profile().collect()
                    if r.display_name is not None)
    parts = {n: {n[i:i + 3] for i in range(len(n) - 2)} for n in names if len(n) >= 3}
    want = {(a, b, len(parts[a] & parts[b]) / len(parts[a] | parts[b]), names[a], names[b])
            for a in parts for b in parts if a < b and 2 * len(parts[a] & parts[b]) >= len(parts[a] | parts[b])}
    found = partners.similar_display_names_job(spark, odd)
    assert found.columns == ["name_a", "name_b", "similarity", "profiles_a", "profiles_b"]
    rows = [tuple(r) for r in found.collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_sets_of_a_common_element_meet_in_small_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 20)
    draw = random.Random(3)
    # Few elements, so that each of them lists many sets.
    sets = {f"s{i}": frozenset(draw.sample(range(12), draw.randrange(3, 9))) for i in range(400)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id string, elements array<int>")
    groups = similar.groups_to_compare(similar.prefixes(df, 0.6, f"{tmp_path}/a")).groupBy("part", "low", "high").count()
    assert max(r["count"] for r in groups.collect()) <= 80
    found = sorted(tuple(r) for r in similar_pairs(df, 0.6, f"{tmp_path}/b").collect())
    assert found == sorted((a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets
                           if a < b and 10 * len(sets[a] & sets[b]) >= 6 * len(sets[a] | sets[b]))
