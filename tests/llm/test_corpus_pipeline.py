"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(lang):
    draw = random.Random(3)
    words = "sol mar luz cielo monte campo rio flor casa noche puente verde camino".split()
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(12)]
    texts += [texts[0], None, "", "?!"]
    return [(i, t, lang, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]


def test_all_stages_without_labels(spark, tmp_path):
    docs = spark.createDataFrame(rows(None), SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.count()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert 12 not in kept and {0, 1, 2} & kept  # a copy goes
    assert all(r.length <= 4096 for r in packed)


def test_labelled_corpora_lose_texts_without_letters(spark):
    docs = spark.createDataFrame(rows("es"), SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(13))
