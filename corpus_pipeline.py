"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns packed pieces. ``run`` writes every
result as Parquet to the shared checkpoint folder and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlink.llm.language_id import language_of, train
from recordlink.llm.minhash_dedup import near_duplicates
from recordlink.llm.pack import pack_documents
from recordlink.llm.secrets_scan import secrets_in
from recordlink.llm.source_mix import mixed_documents
from recordlink.llm.tables import Run, read


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language, learned from the labelled ones.

    Without any labelled text there is nothing to judge by, and all documents stay.
    """
    dictionaries = train(docs)
    if not dictionaries:
        return docs
    found = language_of(F.col("text"), dictionaries).alias("found")
    return docs.select(F.struct("*").alias("row"), found).where("found.accepted").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (5-word shingles, similarity of 0.8 or more)."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets inside texts by their kind; every document stays."""
    rows = docs.select(F.struct("*").alias("row"), secrets_in(F.col("text")).alias("found"))
    text = F.coalesce("found.masked", "row.text")
    changed = {"text": text, "n_chars": F.when(F.col("found.masked").isNull(), F.col("row.n_chars"))
               .otherwise(F.char_length("found.masked").cast("long"))}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    kept = Run(spark, "corpus_pipeline")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept.saved(stage(spark, docs, root), name)
    return docs
