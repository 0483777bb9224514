"""Periodic runs, whitening and histogram packing against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordlink.llm import length_packs, periodic_runs, whitening
from recordlink.llm.pack import END_ID, VOCABULARY


def runs_by_comparison(words):
    """Every distance over the whole text; of equal stretches the smallest distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(24, 3 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, size, period) for (start, size), period in found.items())


def repetitive_text(draw):
    words = []
    letters = "abcde"[:draw.choice([1, 2, 3, 5])]
    while len(words) < draw.choice([20, 60, 200, 400]):
        phrase = draw.choices(letters, k=draw.choice([1, 2, 3, 5, 8, 9, 13, 14, 21, 32, 47]))
        if draw.random() < 0.4:
            phrase = phrase[:len(phrase) // 2] * 2 + phrase[:draw.randrange(3)] + ["x"]
        words += (phrase * draw.randrange(1, 9))[:draw.randrange(1, 300)]
    return words


def test_runs_are_those_of_comparing_all_distances():
    draw, total = random.Random(7), 0
    for _ in range(800):
        words = repetitive_text(draw)
        expected = runs_by_comparison(words)
        assert periodic_runs.find_runs(words) == expected
        total += len(expected)
    assert total > 400


def test_an_endless_phrase_takes_no_longer_than_other_texts():
    assert periodic_runs.find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs.find_runs([str(i % 700) for i in range(300_000)]) == [(0, 300_000, 700)]


def test_runs_keep_their_first_period(spark):
    rows = [(1, "start " + "buy it now " * 12 + "end", 5), (2, None, 5), (3, " \n", 5), (None, "Buy buy", 5), (3, " \n", 5)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [(1, 36, 3)], "start buy it now end"), (2, [], ""), (3, [], ""), (None, [], "Buy buy"), (3, [], "")]


@pytest.mark.parametrize("copies_count", [False, True])
def test_whitened_vectors_have_unit_covariance(spark, copies_count):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    vectors = [*base.tolist(), *[base[0].tolist()] * 40]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    df = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, weight string"),
                          components=4, copies_count=copies_count).toPandas()
    grid = np.floor(256 * np.array(vectors)).astype(int)
    fit = grid if copies_count else np.unique(grid, axis=0)
    values = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert len(df) == 4 * len(vectors) and set(df.n) == {len(fit)} and df.identity_error.max() < 1e-9
    wide = df.pivot(index="vec_id", columns="component", values="whitened").loc[range(60)]
    weights = np.ones(60) + 40 * copies_count * (np.arange(60) == 0)
    assert np.allclose(np.cov(wide.T, aweights=weights, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(df.groupby("component").explained.first(), values[:4] / values.sum())
    first = df[df.component == 1]
    assert [int(d) for d in first.sort_values("vec_id").deviation] == [
        int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum()) for x in grid]


def test_vectors_without_variance_and_of_other_lengths(spark):
    def found(vectors):
        rows = list(enumerate(vectors))
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert found([]) == [] and found([None]) == []
    assert [(r.vec_id, r.component, r.whitened) for r in found([None, []])] == [(1, 1, 0)]
    assert [(r.whitened, r.explained, int(r.deviation)) for r in found([[1.0, 2.0]] * 2)] == [(0, 0, 0)] * 4
    short = found([[1.0], [1.0, 0.0], [2.0, 0.0]])
    assert {r.vec_id: round(r.whitened, 6) for r in short if r.component == 1} == {0: -1, 1: -1, 2: 1}


def test_packs_are_full_and_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    plain, draw = Tokenizer.from_file(path), random.Random(5)
    texts = [None, "", *(" ".join(draw.choices(["one", "two", "green"], k=int(draw.lognormvariate(4, 1)))) for _ in range(150)),
             "long " * 1000]
    rows = [(i, t, 3) for i, t in enumerate(texts)]
    found = length_packs.pack_lengths(spark.createDataFrame(rows, "doc_id long, text string, length int"), capacity=256).collect()
    pieces: dict = {}
    for r in found:
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
    for i, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4").tobytes()
        assert b"".join(part for _, part, _ in sorted(pieces[i])) == ids
        assert {tokens for _, _, tokens in pieces[i]} == {len(ids) // 4}
    sizes: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert all(size <= 256 and size & (size - 1) == 0 for size in sizes.values())
    assert len([size for size in sizes.values() if size < 256]) <= 8


def test_placements_do_not_grow_with_the_documents():
    draw = np.random.default_rng(3)
    lengths, counts = np.unique(np.clip(draw.lognormal(6, 1, 20_000).astype(int), 1, 2048), return_counts=True)
    for factor in (1, 100_000):
        histogram = {int(length): int(n) * factor + 1 for length, n in zip(lengths, counts)}
        placed = length_packs.place_lengths(histogram, 2048)
        tokens = sum(length * n for length, n in histogram.items())
        assert sum((past - first) * piece for _, first, past, _, piece, _, _ in placed) == tokens
        assert len(placed) < 20_000
        # At most one cut for each full sequence.
        assert sum(past - first for _, first, past, start, *_ in placed if start) <= tokens // 2048 + 11


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert length_packs.pack_lengths(docs).count() == 0
    assert periodic_runs.collapse_runs(docs).count() == 0
