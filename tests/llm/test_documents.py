"""Document operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordlink.llm import fingerprints, language_id, minhash_dedup, pack, secrets_scan, source_mix
from recordlink.llm.words import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, found string, copies int"


def docs(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), 7, "x", 9) for i, t, lang, s in rows], SCHEMA)


def texts(count, seed=1, length=60):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(400)]
    return [" ".join(draw.choices(words, k=length)) for _ in range(count)]


ODD = [(900, None, None, None), (901, "", "en", "b"), (902, " \n\t", "en", "b"), (903, "one", "en", None),
       (None, "a row without an id", "en", "a"), (904, "?!. 12", None, "a"), (904, "?!. 12", None, "a")]


def edited(text, changes, seed):
    draw, words = random.Random(seed), text.split()
    for at in draw.sample(range(len(words)), changes):
        words[at] = "changed" + str(draw.randrange(10 ** 6))
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    base = texts(12)
    rows = [(i, t, "en", "a") for i, t in enumerate(base)]
    rows += [(100 + i, base[0], "en", "a") for i in range(20)]
    rows += [(200 + i, edited(base[1], 1 + i % 3, i), "en", "a") for i in range(40)] + ODD
    found = minhash_dedup.near_duplicates(docs(spark, rows), width=3, threshold=0.85).collect()
    sets = {i: shingle_set(t, 3) for i, t, _, _ in rows if i is not None}
    parent = {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(np.intersect1d(sets[a], sets[b]))
            if a < b and shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), top(row.doc_id))
            assert row.kept == (row.doc_id == row.component_id)


def test_texts_that_share_an_id_are_one_document(spark):
    a, b, c = texts(3)
    rows = [(3, a, "en", "a"), (5, a, "en", "a"), (5, b, "en", "a"), (7, edited(b, 1, 2), "en", "a"), (8, c, "en", "a")]
    found = minhash_dedup.near_duplicates(docs(spark, rows), width=3, threshold=0.85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (7, 3), (8, 8)]


def test_a_group_larger_than_a_cell_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "CELL_DOCS", 8)
    base = texts(1)[0]
    rows = [(i, base if i == 0 else edited(base, 1, i), "en", "a") for i in range(40)]
    found = minhash_dedup.near_duplicates(docs(spark, rows), width=3, threshold=0.85).collect()
    assert {r.component_id for r in found} == {0}


def test_texts_of_one_template_form_no_candidate_group(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(minhash_dedup, "CELL_DOCS", 50)
    confirm = minhash_dedup._links
    monkeypatch.setattr(minhash_dedup, "_links", lambda cells, *rest: sent.append(cells.count()) or confirm(cells, *rest))
    template, own = texts(1, 5, 60)[0], texts(400, 6, 25)
    rows = [(i, f"{template} {t}", "en", "a") for i, t in enumerate(own)]
    rows += [(1000 + i, edited(rows[i][1], 1, i), "en", "a") for i in range(0, 400, 40)]
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs(spark, rows), 3, 0.85).collect()}
    assert found == {i: i % 1000 for i, *_ in rows}
    assert sent[0] <= 40


def test_pairs_join_what_agrees_and_nothing_else():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 256, (3, 200), dtype=np.uint8)
    signatures = base[[0, 0, 0, 1, 1, 2]]
    src, dst = minhash_dedup._joining(np.array([7, 7, 8, 9, 10, 11]), signatures, 0.7)
    assert {frozenset(p) for p in zip(src, dst) if p[0] != p[1]} <= {
        frozenset(p) for p in [(0, 1), (0, 2), (1, 2), (3, 4)]}
    assert {2, 3, 4} <= set(src) | set(dst)


def test_language_is_learned_and_odd_texts_are_unknown(spark):
    words = {"xx": "sol mar luz cielo monte".split(), "yy": "wald stein fluss berg wind".split()}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang, "a")
            for i in range(120) for lang in [("xx", "yy")[i % 2]]] + ODD
    found = {r.doc_id: r for r in language_id.identify_languages(docs(spark, rows)).collect()}
    judged = [(found[i].lang_pred, lang) for i, _, lang, _ in rows[:120] if found[i].held_out]
    assert len(judged) > 10 and all(a == b for a, b in judged)
    assert found[0].held_out == (zlib.crc32(b"0") % 4 == 2)
    for i in (900, 901, 902, 904):
        assert (found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_copies_do_not_crowd_out_other_texts_and_late_parts_teach(spark):
    other = [f"word {t} " + "fill " * 400 + "ending" for t in texts(300, 2)]
    rows = [(i, "the same copy", "xx", "a") for i in range(20_000)] + [(i, t, "xx", "a") for i, t in enumerate(other)]
    learned = language_id.train(docs(spark, rows))["xx"].decode()
    assert sum(" ".join(t.split()[1:6]) in learned for t in other) >= language_id.SAMPLE_TEXTS - 1
    assert "ending" in learned


def test_without_labels_every_language_is_unknown(spark):
    rows = [(1, "some text", None, "a")]
    assert [r.lang_pred for r in language_id.identify_languages(docs(spark, rows)).collect()] == ["und"]


def test_equal_samples_estimate_the_generalised_jaccard_similarity():
    errors = []
    for seed in range(40):
        a = texts(1, seed)[0]
        b = edited(a, 5 + seed, seed)
        weights = [{w: t.split().count(w) ** 0.5 for w in t.split()} for t in (a, b)]
        every = set(weights[0]) | set(weights[1])
        true = sum(min(w.get(x, 0) for w in weights) for x in every) / sum(
            max(w.get(x, 0) for w in weights) for x in every)
        prints = [bytes.fromhex(fingerprints.fingerprint_text(t)) for t in (a, b)]
        same = np.mean(np.frombuffer(prints[0], "u2") == np.frombuffer(prints[1], "u2"))
        errors.append(same - true)
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.25


def test_long_texts_without_a_common_word_are_not_alike():
    prints = [fingerprints.fingerprint_text(" ".join(f"{side}{i}" for i in range(100_000))) for side in "ab"]
    a, b = (np.frombuffer(bytes.fromhex(p), "u2") for p in prints)
    assert (a == b).sum() <= 1


def test_fingerprints_of_odd_texts(spark):
    df = docs(spark, ODD).select("text", fingerprints.fingerprint("text").alias("p"))
    prints = [r.p for r in df.collect()]
    assert prints[0] == prints[1] == prints[2] and len(set(prints)) == 4
    alike = df.select(fingerprints.likeness("p", "p").alias("x")).collect()
    assert all(r.x == 1 for r in alike)


def test_secrets_are_found_masked_and_digests_left(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    text = f"é password: 'hunter2hunter2' {key} token=short " + "0a" * 20 + " Zx9Kq2Lw8Rt5Vb1Nm4Pj7 plain_words_and_2024_numbers"
    rows = [(1, text, "en", "a"), *ODD]
    df = docs(spark, rows)
    row = {r.doc_id: r for r in secrets_scan.scan_secrets(df).collect()}
    assert (row[1].n_assign, row[1].n_access, row[1].n_hex) == (1, 1, 1)
    spans = [s.split(":") for s in row[1].spans.split(",")]
    assert [k for k, _, _ in spans] == ["assign", "access", "hex", "random"]
    assert text[int(spans[1][1]):int(spans[1][2])] == key
    assert text[int(spans[3][1]):int(spans[3][2])] == "Zx9Kq2Lw8Rt5Vb1Nm4Pj7"
    masked = df.where("doc_id = 1").select(secrets_scan.secrets_in(df["text"]).alias("s")).first().s.masked
    assert masked == "é <assign>' <access> token=short <hex> <random> plain_words_and_2024_numbers"
    assert row[900].spans == "" and row[900].base_sha256 == row[901].base_sha256


def test_random_letters_short_keys_and_keys_in_paths_are_found():
    # All keys here are made up for the test.
    vocabulary = secrets_scan.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], secrets_scan.VOCABULARY))
    path = "/documents/archive/customers/international/reports/"
    for before, key in (("", "xkqzvbnmwrtpqhgjdkxz"), ("", "xkqzvbnmwrtp-8841920"), ("", "Zx9Kq2Lw8Rt5Vb1N"),
                        (path, "Zx9Kq2Lw8Rt5Vb1Nm4Pj7")):
        text = f"see {before}{key} there"
        spans = secrets_scan.random_strings(text, [], vocabulary)
        assert [text[start:end] for start, end, _ in spans] == [key]
    plain = f"internationalization Rechtsschutzversicherung CUSTOMER_ACCOUNT_BALANCE x86_64-linux-gnu {path} 2024-01-01-12-30"
    assert secrets_scan.random_strings(plain, [], vocabulary) == []


def test_a_failed_assignment_swallows_what_it_matched():
    assert secrets_scan.known_secrets("token=token:abcdefghijk") == []


def test_long_runs_of_letters_or_digits_take_no_longer():
    # Made up: strings that nearly are identifiers.
    for run in ("1" * 5000 + "a-", "a" * 5000 + "1b", "A" * 5000 + "1b"):
        assert not secrets_scan._IDENTIFIER.fullmatch(run)
    for name in ("plain_words_and_2024_numbers", "HTMLParserForPages", "someName/2024"):
        assert secrets_scan._IDENTIFIER.fullmatch(name)


def test_mix_reaches_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 40)), "en", draw.choice("aaaaaabc")) for i in range(600)] + ODD
    found = source_mix.mix_sources(docs(spark, rows)).collect()
    again = source_mix.mix_sources(docs(spark, rows)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    assert sum({r.target: r.target for r in found}.values()) == pytest.approx(sum(r["size"] for r in found))
    taken: dict = {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 3 for target, words in taken.items())


def test_budgets_share_out_what_a_full_source_cannot_take():
    assert source_mix.budgets({"a": 10, "b": 90}, {"a": 1, "b": 1}, 3) == {"a": 30, "b": 70}
    assert source_mix.budgets({"a": 0}, {"a": 1}, 3) == {"a": 0}


def test_packing_keeps_every_token_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pack.VOCABULARY)
    plain = Tokenizer.from_file(path)
    rows = [(i, t, "en", "a") for i, t in enumerate(texts(60, 9, 35))] + ODD[:4]
    rows += [(50_000, "It's À-la-carte, 3.5% <|endoftext|> ''s x́. İ Straße a\x1cb.\x1f" * 30, "en", "a")]
    found = pack.pack_documents(docs(spark, rows), capacity=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in found}
    for i, text, _, _ in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [pack.END_ID], "<u4")
        for start in range(0, len(ids), 256):
            row = pieces.pop((i, start // 256))
            part = ids[start:start + 256]
            assert (row.start, row.length, row.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    ends: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_token_ids_are_those_of_the_tokenizer():
    # Made-up strings of letters that normalise to combining marks, odd white space and control strings.
    path = os.path.join(os.environ["TOKENIZER_DIR"], pack.VOCABULARY)
    ids, plain, draw = pack.TokenIds(path), Tokenizer.from_file(path), random.Random(1)
    parts = ["a", "B", "z", "\u0130", "\u00df", "e\u0301", "\u0915\u093c", "\u0915", "\u093c", "\u0301", ".", ",", "'s",
             "'", " ", " ", "\n", "\u00a0", "\u3000", "\x1c", "\x85", "1", "\u00b2", "_", "-", "<|endoftext|>",
             "<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "\u4e2d", "\ufb01", "\u03a3", "\u200b", "\ufeff", "\x00", "<|"]
    for text in ["VAL\u0130.", "\u0939\u0915\u093c.", *("".join(draw.choices(parts, k=9)) for _ in range(3000))]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_is_close_to_the_least_number_of_sequences():
    draw = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(draw.lognormal(6, 1, 20_000).astype(int), 1, 4096), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    patterns = pack.plan(histogram, 4096)
    packed: dict = {}
    for taken, times in patterns:
        assert sum(length * n for length, n in taken.items()) <= 4096
        for length, n in taken.items():
            packed[length] = packed.get(length, 0) + n * times
    assert packed == histogram
    assert sum(times for _, times in patterns) <= 1.01 * (lengths * counts).sum() / 4096 + 1


@pytest.mark.parametrize("operator", [
    minhash_dedup.near_duplicates, language_id.identify_languages, secrets_scan.scan_secrets,
    source_mix.mix_sources, source_mix.mixed_documents, pack.pack_documents])
def test_an_empty_table_stays_empty(spark, operator):
    assert operator(docs(spark, [])).count() == 0
