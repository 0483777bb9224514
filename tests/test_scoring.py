"""Learned link scoring: candidates, features and held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordlink.plans import scoring
from recordlink.sources.tables import Catalog


def test_candidates_are_name_blocks_only(spark, sf01):
    cat = Catalog(spark, sf01)
    pairs = scoring.candidate_pairs(cat.contact_social_profile(), cat.contact_profiles(), cat.social_profile())
    assert pairs.where("same_trimmed = 0").count() == 0
    bridge_names = cat.contact_social_profile().where(F.col("social_profile_user_name").isNotNull())
    docs = cat.contact_profiles().where(F.col("userName").isNotNull())
    expected = bridge_names.join(docs, F.lower(F.trim("social_profile_user_name")) == F.lower(F.trim("userName")))
    # both sides here are ASCII-space padded only, so Spark's trim agrees with the White_Space trim
    assert pairs.count() == expected.count()


def test_model_beats_chance_on_held_out_rows(spark, sf01):
    cat = Catalog(spark, sf01)
    pairs = scoring.candidate_pairs(cat.contact_social_profile(), cat.contact_profiles(), cat.social_profile())
    result = scoring.train_and_score(pairs)
    assert result.held_out_auc > 0.55
    scores = result.scored.agg(F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0
    assert scores[2] == pairs.count()
