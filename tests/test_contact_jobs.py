"""Partner matching, place recovery, erasure and location history against plain Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from recordlink.functions.location import LOCATION_COLUMNS, location_shape
from recordlink.plans import  lifecycle, partners, places
from recordlink.plans.documents import flatten_locations
from recordlink.sources.sinks import ParquetTarget
from recordlink.sources.tables import Catalog

#: All characters with the White_Space property.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def key(text):
    return None if text is None else text.strip(SPACES).lower()


def one_typo(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return short[at:] == long[at + 1:]
    return a[at + 1:] == b[at + 1:] or (a[at:at + 2] == b[at:at + 2][::-1] and a[at + 2:] == b[at + 2:])


def partner_matches(partner_rows, profile_rows):
    rules = [("exact", lambda a, b: a == b), ("case", lambda a, b: a.lower() == b.lower()),
             ("space", lambda a, b: key(a) == key(b)), ("typo", lambda a, b: one_typo(key(a), key(b)))]
    names = defaultdict(list)
    for profile_id, name in profile_rows:
        if name is not None:
            names[name].append(profile_id)
    out = Counter()
    for row_id, name in partner_rows:
        found = []
        for rule, fits in rules if name is not None else []:
            found = [(row_id, p, rule) for other, ids in names.items() if fits(name, other) for p in ids]
            if found:
                break
        out.update(found or [(row_id, None, "none")])
    return out


def test_partner_rules_on_small_rows(spark):
    # Names made up for this test.
    typed = ["ann", "ANN", " ann ", "anm", "nan", "an", "annn", "", None, "bob", "ob", "x", "\U0001F600ann", "İda",
             "aann", "naann"]
    known = ["ann", "Ann", "anna", "İDA", "a", "", None, "boo", "ann", "nnaa"]
    p = spark.createDataFrame(list(enumerate(typed)), "id long, userName string")
    s = spark.createDataFrame(list(enumerate(known)), "id long, username string")
    got = Counter(tuple(r) for r in partners.partner_profile_matching(p, s).collect())
    assert got == partner_matches(enumerate(typed), enumerate(known))
    assert partners.partner_profile_matching(p.limit(0), s).count() == 0


def test_partner_matching_of_all_rows(spark, odd):
    cat = Catalog(spark, odd)
    got = Counter(tuple(r) for r in partners.partner_profile_matching_job(spark, odd).collect())
    assert got == partner_matches([tuple(r) for r in cat.partner_profiles().select("id", "userName").collect()],
                                  [tuple(r) for r in cat.social_profile().select("id", "username").collect()])


def test_location_value_variants(spark, odd):
    cat = Catalog(spark, odd)
    elements = [r for t in (cat.contact_profiles(), cat.partner_profiles().withColumn("_id", F.lit("")))
                for r in flatten_locations(t).collect()]
    counts = Counter((field, r[field]) for r in elements for field in ("country", "state") if r[field] is not None)
    groups = defaultdict(list)
    for (field, value), n in counts.items():
        plain = "".join(c for c in unicodedata.normalize("NFD", key(value)) if unicodedata.category(c) != "Mn")
        groups[field, plain].append((-n, value))
    want = {(field, value, plain, -n, min(group)[1]) for (field, plain), group in groups.items()
            if len(group) > 1 for n, value in group}
    rows = places.location_value_variants_job(spark, odd).collect()
    assert want and {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_plain_text_location_recovery(spark, odd):
    docs = Catalog(spark, odd).contact_profiles()
    known = defaultdict(list)
    for r in flatten_locations(docs).collect():
        both = None if r.city is None or r.country is None else f"{r.city}, {r.country}"
        for label in {key(r.original_location), key(r.city), key(both)} - {None}:
            known[label].append(r)
    want = Counter()
    for r in docs.select("_id", "location", location_shape("location").alias("shape")).where("shape = 'text'").collect():
        found = known.get(key(r.location), [])
        sets = [{f[c] for f in found} - {None} for c in ("city", "state", "country")]
        want[(r["_id"], r.location, *[min(s) if len(s) == 1 else None for s in sets], len(found))] += 1
    assert Counter(tuple(r) for r in places.plain_text_location_recovery(docs).collect()) == want


def events_in_order(spark, root):
    """Each event once with its document's first location, by event time."""
    events = lifecycle.distinct_events(Catalog(spark, root).profile_changes())
    rows = events.select("*", lifecycle.first_location("location").alias("first")).collect()
    return sorted(rows, key=lambda r: (r.cluster_time, r.resume_token))


def apply_event(document, e):
    """State of a document, ``(name, first location)`` or None, after an event."""
    if e.op == "delete":
        return None
    name, first = document or (None, None)
    if e.op != "update" or e.userName is not None:
        name = e.userName
    if e.op != "update" or e.location is not None:
        first = e["first"]
    return name, first


def test_bridge_location_history(spark, odd):
    bridge = Catalog(spark, odd).contact_social_profile().collect()
    by_name = defaultdict(list)
    for r in bridge:
        by_name[r.social_profile_user_name].append(r.id)
    base = {r.id: tuple(r[c] for c in LOCATION_COLUMNS) for r in bridge}
    current, changes, documents, want = dict(base), Counter(), {}, set()
    for e in events_in_order(spark, odd):
        before = documents.get(e.doc_id, (None,))[0]
        state = apply_event(documents.pop(e.doc_id, (None, None))[:2] if e.doc_id in documents else None, e)
        if state is not None:
            documents[e.doc_id] = (*state, e.cluster_time)
        for name in {before, state and state[0]} - {None}:
            held = [(-t.timestamp(), doc_id, tuple(first)) for doc_id, (n, first, t) in documents.items()
                    if n == name and first is not None]
            best = min(held, key=lambda x: x[:2])[2] if held else None
            for row in by_name[name]:
                new = best or base[row]
                if new != current[row]:
                    changes[row] += 1
                    values = [v for pair in zip(current[row], new) for v in pair]
                    want.add((row, changes[row], e.resume_token, e.cluster_time, *values))
                    current[row] = new
    rows = lifecycle.bridge_location_history_job(spark, odd).collect()
    assert want and {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_deleted_profile_erasure(spark, odd, tmp_path):
    cat = Catalog(spark, odd)
    docs = cat.contact_profiles()
    stored, names = {}, defaultdict(set)
    for r in docs.collect():
        names[r["_id"]].add(r.userName)
    for r in lifecycle.document_latest_version(docs).collect():
        stored[r["_id"]] = ((r.userName, None), r.updatedAt)
    for e in events_in_order(spark, odd):
        names[e.doc_id].add(e.userName)
        document, since = stored.get(e.doc_id, (None, None))
        if since is None or e.cluster_time > since:
            stored[e.doc_id] = (apply_event(document, e), since)
    present = {d[0] for d, _ in stored.values() if d is not None}
    orphaned = {n for i, (d, _) in stored.items() if d is None for n in names[i]} - present - {None}
    assert orphaned
    # Every row gets a location, so that there is something to erase.
    bridge = cat.contact_social_profile().withColumn("city", F.lit("Springfield"))
    target = ParquetTarget(str(tmp_path / "bridge"))
    bridge.write.parquet(target.path)
    changes = cat.profile_changes()
    rows = lifecycle.erase_deleted_profiles(target.read(spark), docs, changes, target, str(tmp_path / "a")).collect()
    erased = {r.id for r in rows if r.erased}
    assert len(rows) == bridge.count() == target.read(spark).count()
    assert erased == {r.id for r in bridge.collect() if r.social_profile_user_name in orphaned} != set()
    assert all(r.city == (None if r.erased else "Springfield") for r in rows)
    log = spark.read.parquet(str(tmp_path / "a" / "erased"))
    assert {r.id for r in log.collect()} == erased and "city" not in log.columns
    again = lifecycle.erase_deleted_profiles(target.read(spark), docs, changes, target, str(tmp_path / "b"))
    assert again.where("erased").count() == 0


def test_partitioned_export_keeps_empty_and_long_values(spark, tmp_path):
    from recordlink.sources.sinks import write_partitioned
    rows = [(1, ""), (2, None), (3, "ä/=%" * 100), (4, "Chile")]
    df = spark.createDataFrame(rows, "id long, country string")
    assert sorted(map(tuple, write_partitioned(df, str(tmp_path / "out"), "country").collect())) == rows
