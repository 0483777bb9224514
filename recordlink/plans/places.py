"""Jobs over location values: spelling variants, and recovery of plain-text locations."""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.location import LOCATION_COLUMNS, location_elements, location_shape
from ..functions.names import trimmed_name_key
from ..sources.sinks import stage
from ..sources.tables import Catalog
from ..workspace import new_run_folder
from .documents import document_latest_version


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Canonical decomposition without its nonspacing marks; letters that do not decompose stay."""
    return texts.map(lambda text: "".join(c for c in unicodedata.normalize("NFD", text)
                                          if unicodedata.category(c) != "Mn"), na_action="ignore")


def location_value_variants(sources: list[DataFrame]) -> DataFrame:
    """Country and state values that differ only by case, surrounding white space or accents.

    ``sources`` are tables with a ``location`` text. Values that agree in
    ``value_key`` form a group, and every value of a group with at least two is
    returned with the number of elements that hold it. ``canonical`` is the
    group's most frequent value, then the smallest. Elements are counted per
    distinct value first, so Python sees each value once.
    """
    elements = None
    for source in sources:
        found = location_elements(source, [], pos=None).select("country", "state")
        elements = found if elements is None else elements.unionByName(found)
    values = elements.select(F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in ("country", "state")]))
        .alias("v")).select("v.*").where("value IS NOT NULL")
    counts = values.groupBy("field", "value").agg(F.count("*").alias("elements")) \
        .withColumn("value_key", without_accents(trimmed_name_key("value")))
    counts = stage(counts, new_run_folder(counts.sparkSession, "location_value_variants"))
    groups = counts.groupBy("field", "value_key").agg(
        F.count("*").alias("spellings"), F.min(F.struct(-F.col("elements"), "value")).getField("value")
        .alias("canonical")).where("spellings > 1")
    return counts.join(groups, ["field", "value_key"]).select("field", "value", "value_key", "elements", "canonical")


def location_value_variants_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return location_value_variants([cat.contact_profiles(), cat.partner_profiles()])


def plain_text_location_recovery(docs: DataFrame) -> DataFrame:
    """City, state and country for documents whose location is plain text.

    The structured locations of the collection are the known places. A place
    matches a text that equals its original location, its city, or its city and
    country joined by a comma, ignoring case and surrounding white space. A field
    is filled only when all matching places that have it agree, so nothing is
    guessed. Places are summed per label first; a text that very many documents
    share then meets one row, and that join can be split.
    """
    places = location_elements(docs, [], pos=None).groupBy(*LOCATION_COLUMNS).agg(F.count("*").alias("n"))
    labels = F.array_distinct(F.array_compact(F.array(
        trimmed_name_key("original_location"), trimmed_name_key("city"),
        trimmed_name_key(F.concat("city", F.lit(", "), "country")))))
    fields = ["city", "state", "country"]
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in fields]
    known = places.withColumn("label", F.explode(labels)).groupBy("label").agg(F.sum("n").alias("matches"), *agreed)
    known = stage(known, new_run_folder(docs.sparkSession, "known_places"))
    texts = docs.select("_id", "location", location_shape("location").alias("shape")).where("shape = 'text'")
    return texts.join(known, trimmed_name_key("location") == F.col("label"), "left").select(
        "_id", "location", *[F.col(f"_{c}").alias(c) for c in fields],
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def plain_text_location_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    return plain_text_location_recovery(Catalog(spark, root).contact_profiles())


# --- which location columns determine which -----------------------------------------

def location_dependencies(docs: DataFrame) -> DataFrame:
    """How well each set of location columns determines another one, to know which gaps can be filled safely.

    Counts the location elements of each document's latest version. One row per
    ``determinant`` (names joined by commas) and ``dependent``: ``elements`` in
    which none of them is NULL, ``determinant_values``, and ``violations``, the
    fewest elements to remove until equal determinants have equal dependents.
    Equal elements are counted first, so common places cost no more than rare ones.
    """
    elements = location_elements(document_latest_version(docs), ["_id"]).groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    pairs = []
    for dependent in LOCATION_COLUMNS:
        others = [c for c in LOCATION_COLUMNS if c != dependent]
        for size in range(1, len(others) + 1):
            for chosen in combinations(others, size):
                known = F.lit(True)
                for c in (dependent, *chosen):
                    known = known & F.col(c).isNotNull()
                pairs.append(F.struct(F.lit(",".join(chosen)).alias("determinant"), F.lit(dependent).alias("dependent"),
                                      F.when(known, F.array(*chosen)).alias("key"), F.col(dependent).alias("value")))
    return elements.select("n", F.explode(F.array(*pairs)).alias("pair")).select("n", "pair.*") \
        .groupBy("determinant", "dependent", "key", "value").agg(F.sum("n").alias("n")) \
        .groupBy("determinant", "dependent", "key").agg(F.sum("n").alias("n"), F.max("n").alias("most")) \
        .groupBy("determinant", "dependent").agg(
            F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("elements"),
            F.count("key").alias("determinant_values"),
            F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n") - F.col("most"))), F.lit(0)).alias("violations"))


def location_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return location_dependencies(Catalog(spark, root).contact_profiles())
