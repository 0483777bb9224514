"""Learned scoring of bridge-row and document pairs.

The fixed rules match a bridge row to documents whose user name is equal
exactly, or ignoring case. A learned scorer instead weighs several signals
and ranks candidates by a match probability.

Candidates are pairs whose user names agree after trimming white space and
ignoring case (the loosest of the name rules). A bridge row's user name is a
copy that is sometimes wrong, while the social profile it points to holds the
network's own handle. A candidate whose document name also matches that
handle (ignoring case and surrounding space) is confirmed by two sources and
labelled a match; one that matches only the bridge copy is labelled a
non-match. Candidates whose bridge row has no linked handle are unlabelled
and only scored.

Features are built-in string functions evaluated in the JVM: equality under
the three name rules, edit distance, length gap, the size of the name block
(generic handles are shared by many documents), whether the document has
usable locations, and how close the profile's display name is to the
document's full name and e-mail address. The handle itself is left out, as
it defines the label. The model is Spark ML's logistic regression, trained
on a deterministic hash split of the bridge rows; the held-out rows measure
it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import element_count
from ..functions.names import name_key, trimmed_name_key
from ..sources.tables import Catalog
from ..workspace import checkpoint_root

FEATURES = ["exact", "same_case_folded", "same_trimmed", "edit_ratio", "length_gap",
            "log_block_docs", "has_locations", "full_name_ratio", "email_name_ratio"]


def _ratio(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, 0 when either side is NULL."""
    longest = F.greatest(F.length(a), F.length(b))
    r = F.lit(1.0) - F.levenshtein(a, b) / F.when(longest > 0, longest)
    return F.coalesce(r, F.lit(0.0)).cast("double")


def candidate_pairs(bridge: DataFrame, docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bridge-document pairs of one name block, with features and the handle-agreement label."""
    b = bridge.select(F.col("id").alias("bridge_id"), F.col("social_profile_id").alias("_sp"),
                      F.col("social_profile_user_name").alias("b_name"))
    d = docs.select(F.col("_id").alias("doc_id"),
                    F.col("userName").alias("d_name"), F.col("fullName").alias("d_full"),
                    F.regexp_replace(F.split(F.try_element_at("emails", F.lit(1)), "@").getItem(0), r"[._\d]+", " ")
                    .alias("d_mail"),
                    (element_count("location") > 0).alias("_has_loc"),
                    "updatedAt")
    block = d.where(F.col("d_name").isNotNull()).groupBy(trimmed_name_key("d_name").alias("_bk")) \
        .agg(F.count(F.lit(1)).alias("_block_docs"))
    pairs = b.join(d, trimmed_name_key(b["b_name"]) == trimmed_name_key(d["d_name"]), "inner")
    p = profiles.select(F.col("id").alias("_pid"), F.col("display_name").alias("p_display"),
                        F.col("username").alias("p_user"))
    pairs = pairs.join(p, pairs["_sp"] == p["_pid"], "left") \
        .join(block, trimmed_name_key(pairs["d_name"]) == block["_bk"], "left")
    a, c = F.col("b_name"), F.col("d_name")
    return pairs.select(
        "bridge_id", "doc_id", "updatedAt", "b_name", "d_name",
        F.coalesce(a == c, F.lit(False)).cast("double").alias("exact"),
        F.coalesce(name_key(a) == name_key(c), F.lit(False)).cast("double").alias("same_case_folded"),
        F.coalesce(trimmed_name_key(a) == trimmed_name_key(c), F.lit(False)).cast("double").alias("same_trimmed"),
        _ratio(trimmed_name_key(a), trimmed_name_key(c)).alias("edit_ratio"),
        F.coalesce(F.abs(F.length(a) - F.length(c)), F.lit(99)).cast("double").alias("length_gap"),
        F.log1p(F.coalesce(F.col("_block_docs"), F.lit(0))).cast("double").alias("log_block_docs"),
        F.col("_has_loc").cast("double").alias("has_locations"),
        _ratio(F.lower(F.col("p_display")), F.lower(F.col("d_full"))).alias("full_name_ratio"),
        _ratio(F.lower(F.col("p_display")), F.trim(F.lower(F.col("d_mail")))).alias("email_name_ratio"),
        F.col("p_user").isNotNull().alias("labelled"),
        F.coalesce(trimmed_name_key(F.col("p_user")) == trimmed_name_key(c), F.lit(False))
        .cast("double").alias("label"),
    )


def held_out(pairs: DataFrame, fraction: float = 0.25) -> Column:
    """Deterministic split by bridge row: the same row is always on the same side."""
    buckets = 1000
    return F.pmod(F.xxhash64("bridge_id"), F.lit(buckets)) < F.lit(int(fraction * buckets))


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01),
    ])


@dataclass
class ScoringResult:
    model: PipelineModel
    scored: DataFrame
    held_out_auc: float


def train_and_score(pairs: DataFrame) -> ScoringResult:
    """Fit on labelled training pairs, measure on held-out pairs, score every pair.

    The pairs are written once to the shared checkpoint folder: fitting,
    measuring and scoring each pass over them, and reading the written copy
    avoids computing the name join again for every pass while keeping the
    lineage short if an executor is lost.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    labelled = pairs.where("labelled")
    # Matches far outnumber non-matches; weight each class to half the total.
    positive_share = labelled.agg(F.avg("label")).first()[0] or 0.5
    positive_share = min(max(positive_share, 1e-6), 1 - 1e-6)
    weight = F.when(F.col("label") == 1.0, 0.5 / positive_share).otherwise(0.5 / (1 - positive_share))
    pairs = pairs.withColumn("weight", weight)
    labelled = pairs.where("labelled")
    train = labelled.where(~held_out(labelled))
    test = labelled.where(held_out(labelled))
    model = pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(test))
    scored = model.transform(pairs).select(
        "bridge_id", "doc_id", "b_name", "d_name",
        vector_to_array("probability").getItem(1).alias("score"),
        "labelled", "label")
    return ScoringResult(model, scored, auc)


def learned_link_scoring(bridge: DataFrame, docs: DataFrame, profiles: DataFrame) -> DataFrame:
    return train_and_score(candidate_pairs(bridge, docs, profiles)).scored


def learned_link_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return learned_link_scoring(cat.contact_social_profile(), cat.contact_profiles(), cat.social_profile())
