"""Jobs over the contact-profile collection alone.

Each job has a DataFrame-level function that takes the collection and
returns the result, and a ``*_job(spark, root)`` function that reads the
collection from a ``Catalog`` folder and runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import (
    LOCATION_COLUMNS,
    element_count,
    location_elements,
    location_shape,
    looks_like_json_array,
    parse_location_array,
    quarantine_reason,
)
from ..functions.names import name_key
from ..operators.profile import preview, profile
from ..operators.update import descending, first_per_key
from ..sources.tables import Catalog


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).contact_profiles()


# --- parsing the location text ------------------------------------------------

def flatten_locations(docs: DataFrame) -> DataFrame:
    """One row per location element of every document row, repeats kept."""
    return location_elements(docs, ["_id", "id", "userName"])


def flatten_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_locations(_docs(spark, root))


def location_array_flag(docs: DataFrame) -> DataFrame:
    """Documents with a non-NULL location and whether it starts with ``[``."""
    return docs.where(F.col("location").isNotNull()).select(
        "_id", "userName", "location", looks_like_json_array("location").alias("location_is_array"))


def location_array_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return location_array_flag(_docs(spark, root))


def parse_location_column(docs: DataFrame) -> DataFrame:
    """Every document row with its location parsed into a typed array (or NULL)."""
    return docs.select("_id", "userName", parse_location_array("location").alias("parsed"))


def parse_location_array_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_location_column(_docs(spark, root))


def location_shape_report(docs: DataFrame) -> DataFrame:
    """Documents and location elements per shape of the location text."""
    shaped = docs.select(location_shape("location").alias("shape"),
                         element_count("location").alias("n"))
    return shaped.groupBy("shape").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("n").cast("bigint")).alias("elements"))


def location_shape_report_job(spark: SparkSession, root: str) -> DataFrame:
    return location_shape_report(_docs(spark, root))


def location_quarantine(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into usable elements and a quarantine with a reason.

    Returns ``(elements, quarantine)``. A document row lands in at most one
    of them: usable arrays give elements, JSON-looking text that cannot be
    used is quarantined, and NULL, empty or plain text goes to neither.
    """
    quarantine = docs.select("_id", "location", quarantine_reason("location").alias("reason")) \
        .where(F.col("reason").isNotNull())
    return flatten_locations(docs), quarantine


def location_quarantine_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the usable elements and the quarantine under ``out_dir``; return the quarantine."""
    from ..workspace import new_run_folder
    out_dir = out_dir or new_run_folder(spark, "location_quarantine")
    elements, quarantine = location_quarantine(_docs(spark, root))
    elements.write.mode("overwrite").parquet(f"{out_dir}/location_elements")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/location_quarantine")
    return spark.read.parquet(f"{out_dir}/location_quarantine")


def location_count_distribution(docs: DataFrame) -> DataFrame:
    """Histogram: how many document rows carry ``n`` location elements."""
    return docs.select(element_count("location").cast("int").alias("n")) \
        .groupBy("n").agg(F.count(F.lit(1)).alias("documents"))


def location_count_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return location_count_distribution(_docs(spark, root))


def state_country_rollup(docs: DataFrame) -> DataFrame:
    """Element counts per (country, state), per country, and in total.

    One ``rollup`` pass; ``grouping_id`` tells the levels apart, so a NULL
    country or state in the data stays a value of its own and is never
    confused with a subtotal row.
    """
    elements = flatten_locations(docs).select("country", "state")
    rolled = elements.rollup("country", "state").agg(
        F.count(F.lit(1)).alias("elements"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "state", "elements")


def state_country_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return state_country_rollup(_docs(spark, root))


def conflicting_user_countries(docs: DataFrame) -> DataFrame:
    """User names whose documents place them in more than one country."""
    elements = flatten_locations(docs.where(F.col("userName").isNotNull())) \
        .where(F.col("country").isNotNull())
    per_name = elements.groupBy("userName").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("elements"))
    return per_name.where(F.size("countries") >= 2)


def conflicting_user_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_user_countries(_docs(spark, root))


def duplicate_location_elements(docs: DataFrame) -> DataFrame:
    """Location elements that repeat across different documents of one user name.

    One row per user name and element value (city, country, state,
    original_location; NULL equal to NULL) found in two or more distinct
    documents: ``elements`` counts the element rows, repeats included, and
    ``documents`` the distinct documents. These are the copies a keyed
    update collapses into one value. Counted per document first, then per
    element value, so a hot user name is pre-aggregated in every task.
    """
    keys = ["userName", *LOCATION_COLUMNS]
    elements = flatten_locations(docs.where(F.col("userName").isNotNull()))
    per_doc = elements.groupBy(*keys, "_id").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_doc.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("elements"),
                                           F.count(F.lit(1)).cast("bigint").alias("documents"))
    return per_value.where(F.col("documents") >= 2)


def duplicate_location_elements_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_location_elements(_docs(spark, root))


# --- versions and copies --------------------------------------------------------

def document_latest_version(docs: DataFrame) -> DataFrame:
    """One current row per ``_id``: latest ``updatedAt``, then smallest location and name.

    A hash aggregate over ``min(struct(...))``, pre-aggregated per task, so a
    document stored many times never gathers its copies in one task.
    """
    order = [descending("updatedAt"), F.col("location"), F.col("userName"), F.col("id")]
    return first_per_key(docs, ["_id"], order, ["id", "userName", "location", "updatedAt"])


def document_latest_version_job(spark: SparkSession, root: str) -> DataFrame:
    return document_latest_version(_docs(spark, root))


def document_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Ids stored more than once: rows, distinct versions and exact copies.

    Distinct full rows come from grouping on every column (NULL equal to
    NULL), then a second aggregate per ``_id``; no window, no collect.
    """
    full = docs.groupBy(*docs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = full.groupBy("_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("updatedAt").alias("versions"))
    return per_id.where(F.col("rows") >= 2).select(
        "_id", F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"))


def document_exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return document_exact_duplicates(_docs(spark, root))


# --- user names -----------------------------------------------------------------

def username_collision_report(docs: DataFrame) -> DataFrame:
    """Case-insensitive user names shared by two or more distinct documents."""
    named = docs.where(F.col("userName").isNotNull()) \
        .select(name_key("userName").alias("name_key"), "_id", "userName")
    grouped = named.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("_id").alias("distinct_docs"),
        F.count_distinct("userName").alias("spellings"))
    return grouped.where(F.col("distinct_docs") >= 2)


def username_collision_report_job(spark: SparkSession, root: str) -> DataFrame:
    return username_collision_report(_docs(spark, root))


def top_usernames(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-insensitive user names with their counts.

    Counts are exact: a hash aggregate with map-side partial counts is as
    cheap as a sketch here and its error is zero. Only the final top-k is
    ordered, with ties broken by the key so the result is repeatable.
    """
    counts = docs.where(F.col("userName").isNotNull()) \
        .groupBy(name_key("userName").alias("name_key")) \
        .agg(F.count(F.lit(1)).alias("approx_documents"))
    return counts.orderBy(F.desc("approx_documents"), "name_key").limit(k)


def approx_top_usernames_job(spark: SparkSession, root: str) -> DataFrame:
    return top_usernames(_docs(spark, root))


def approx_distinct_users_per_country(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct case-insensitive names per country."""
    elements = location_elements(docs.where(F.col("userName").isNotNull()), ["userName"], pos=None) \
        .where(F.col("country").isNotNull())
    return elements.groupBy("country").agg(
        F.approx_count_distinct(name_key("userName"), rsd).alias("approx_users"))


def approx_distinct_users_per_country_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_users_per_country(_docs(spark, root))


def approx_location_count_quantiles(docs: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the element count of documents with elements.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error about ``1 / accuracy`` of the row count.
    """
    counts = docs.select(element_count("location").alias("n")).where(F.col("n") > 0)
    q = counts.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("value").cast("int").alias("value"))


def approx_location_count_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_location_count_quantiles(_docs(spark, root))


# --- profiles and previews ------------------------------------------------------

def preview_documents(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` document rows with the smallest ``(_id, updatedAt)``, values whole."""
    return preview(docs.select("_id", "userName", "location", "updatedAt"), n,
                   [F.col("_id").asc_nulls_first(), F.col("updatedAt").asc_nulls_first(),
                    "userName", "location"])


def preview_rows_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return preview_documents(_docs(spark, root), n)


def filtered_document_profile(docs: DataFrame) -> DataFrame:
    """Profile of documents with a location, after adding the array flag."""
    flagged = docs.where(F.col("location").isNotNull()) \
        .withColumn("location_is_array", looks_like_json_array("location"))
    return profile(flagged)


def filtered_document_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return filtered_document_profile(_docs(spark, root))
