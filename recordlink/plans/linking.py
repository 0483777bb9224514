"""Link contact mappings, bridge rows, social profiles and documents.

The four-way link follows ``contact_mapping.enriched_contact_id`` to bridge
rows, ``social_profile_id`` to social profiles, and the profile's user name,
ignoring case, to documents that have any location. It is a bag join: a
popular enriched contact or a generic handle multiplies rows.

Counting jobs never materialise that fan-out. The mapping side is reduced to
a row count per enriched contact and the document side to a row count per
name key, both with partial (map-side) aggregation; the bridge-profile rows
then meet one row per key on each side, and the linked-row count is the sum
of the products. Only ``linked_rows`` builds the rows themselves, because
returning them is its purpose.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import looks_like_json_array
from ..functions.names import name_key, trimmed_name_key, unicode_trim
from ..operators.link import bridge_rows, prefix_columns
from ..operators.profile import inventory
from ..session import case_sensitive
from ..sources.tables import Catalog

log = logging.getLogger(__name__)


def _catalog_tables(spark: SparkSession, root: str):
    cat = Catalog(spark, root)
    return cat.contact_mapping(), cat.contact_social_profile(), cat.social_profile(), cat.contact_profiles()


def located_documents(docs: DataFrame) -> DataFrame:
    """Documents that take part in the link: any non-NULL location text."""
    return docs.where(F.col("location").isNotNull())


def link_profiles(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Profiles of the four inputs of the link, the documents filtered and flagged."""
    flagged = located_documents(docs).withColumn("location_is_array", looks_like_json_array("location"))
    return inventory({"contact_mapping": mapping, "contact_social_profile": bridge,
                      "social_profile": profiles, "contact_profiles": flagged})


def _keyed_link(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Bridge-profile rows with the mapping and document multiplicities of their keys.

    One row per (bridge row, social profile) pair that reaches at least one
    mapping row and one document; ``_m`` and ``_d`` count those rows.
    """
    m = mapping.where(F.col("enriched_contact_id").isNotNull()) \
        .groupBy(F.col("enriched_contact_id").alias("_ec")).agg(F.count(F.lit(1)).alias("_m"))
    d = located_documents(docs).where(F.col("userName").isNotNull()) \
        .groupBy(name_key("userName").alias("_key")).agg(F.count(F.lit(1)).alias("_d"))
    bp = bridge.select("enriched_contact_id", "social_profile_id") \
        .join(profiles.select(F.col("id").alias("_sp"), "network", name_key("username").alias("_pkey")),
              F.col("social_profile_id") == F.col("_sp"), "inner")
    return bp.join(m, bp["enriched_contact_id"] == m["_ec"], "inner") \
        .join(d, F.col("_pkey") == d["_key"], "inner")


def linked_profile_count(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """One row: the number of linked rows (a bag count; 0 when nothing links)."""
    k = _keyed_link(mapping, bridge, profiles, docs)
    return k.agg(F.coalesce(F.sum(F.col("_m") * F.col("_d")), F.lit(0)).cast("bigint").alias("row_count"))


def linked_profile_count_job(spark: SparkSession, root: str, show_profiles: bool = True) -> DataFrame:
    mapping, bridge, profiles, docs = _catalog_tables(spark, root)
    if show_profiles:
        for r in link_profiles(mapping, bridge, profiles, docs).collect():
            log.info("%s: %d rows, %d columns: %s", r.source, r.row_count, r.column_count, r.column_names)
    return linked_profile_count(mapping, bridge, profiles, docs)


def linked_count_by_network(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Linked rows and distinct enriched contacts per network of the linking profile."""
    k = _keyed_link(mapping, bridge, profiles, docs)
    return k.groupBy("network").agg(
        F.sum(F.col("_m") * F.col("_d")).cast("bigint").alias("linked_rows"),
        F.count_distinct("enriched_contact_id").alias("contacts"))


def linked_count_by_network_job(spark: SparkSession, root: str) -> DataFrame:
    return linked_count_by_network(*_catalog_tables(spark, root))


def distinct_linked_contacts(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """One row: distinct enriched contacts among the linked rows.

    Computed exactly from the keyed link, which already avoids the fan-out;
    an exact distinct count over at most one row per bridge row is cheaper
    than a sketch and has no error.
    """
    k = _keyed_link(mapping, bridge, profiles, docs)
    return k.agg(F.count_distinct("enriched_contact_id").cast("bigint").alias("approx_contacts"))


def approx_distinct_linked_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_linked_contacts(*_catalog_tables(spark, root))


def linked_rows(mapping: DataFrame, bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """The linked rows themselves, every column prefixed by its source.

    Prefixes are ``becm_``, ``ecsp_``, ``sp_`` and ``mongo_``; the documents
    also carry ``mongo_location_is_array``. The bridge-profile pairs meet the
    documents first, and the skewed mapping side joins last, where adaptive
    execution can split its hot partitions.
    """
    m = prefix_columns(mapping, "becm_")
    b = prefix_columns(bridge, "ecsp_")
    p = prefix_columns(profiles, "sp_")
    flagged = located_documents(docs).withColumn("location_is_array", looks_like_json_array("location"))
    d = prefix_columns(flagged, "mongo_")
    bp = b.join(p, b["ecsp_social_profile_id"] == p["sp_id"], "inner")
    bpd = bp.join(d, name_key(bp["sp_username"]) == name_key(d["mongo_userName"]), "inner")
    j = m.join(bpd, m["becm_enriched_contact_id"] == bpd["ecsp_enriched_contact_id"], "inner")
    return j.select(*m.columns, *b.columns, *p.columns, *d.columns)


def linked_rows_export_job(spark: SparkSession, root: str) -> DataFrame:
    rows = linked_rows(*_catalog_tables(spark, root))
    return rows.select("becm_id", "ecsp_id", "sp_id", "mongo__id", "mongo_userName", "mongo_location_is_array")


def bridge_join_rows_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    rows = bridge_rows(cat.contact_mapping(), cat.contact_social_profile(), cat.social_profile())
    return rows.select("becm_id", "ecsp_id", "sp_id", "sp_username", "sp_network")


# --- name matching ---------------------------------------------------------------

def case_insensitive_name_matches(profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Social profiles and documents whose user names are equal ignoring case."""
    # Spark resolves column names ignoring case, so the two name columns are
    # kept apart under private names until the final projection.
    p = profiles.select(F.col("id").alias("social_profile_id"), F.col("username").alias("_p_name"))
    d = docs.select(F.col("_id").alias("doc_id"), F.col("userName").alias("_d_name"))
    return p.join(d, name_key(p["_p_name"]) == name_key(d["_d_name"]), "inner") \
        .select("social_profile_id", F.col("_p_name").alias("username"), "doc_id",
                F.col("_d_name").alias("userName"))


def case_insensitive_name_matches_job(spark: SparkSession, root: str) -> DataFrame:
    # Two of the columns, username and userName, differ by case alone. Only a session
    # that tells them apart can write them to files.
    cat = Catalog(case_sensitive(spark), root)
    return case_insensitive_name_matches(cat.social_profile(), cat.contact_profiles())


def _bridge_doc_pairs(bridge: DataFrame, docs: DataFrame, key) -> DataFrame:
    b = bridge.select("id", "social_profile_user_name")
    d = docs.select(F.col("_id").alias("doc_id"), "userName")
    return b.join(d, key(b["social_profile_user_name"]) == key(d["userName"]), "inner")


def case_only_name_matches(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Bridge-document pairs equal ignoring case but not exactly."""
    pairs = _bridge_doc_pairs(bridge, docs, name_key)
    return pairs.where(F.col("social_profile_user_name") != F.col("userName")) \
        .select("id", "social_profile_user_name", "doc_id", "userName")


def case_only_name_matches_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return case_only_name_matches(cat.contact_social_profile(), cat.contact_profiles())


def whitespace_name_mismatches(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Bridge-document pairs that match only after trimming white space and case."""
    pairs = _bridge_doc_pairs(bridge, docs, trimmed_name_key)
    return pairs.where(name_key("social_profile_user_name") != name_key("userName")) \
        .select("id", "social_profile_user_name", "doc_id", "userName")


def whitespace_name_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return whitespace_name_mismatches(cat.contact_social_profile(), cat.contact_profiles())


def unmatched_bridge_names(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Bridge rows whose user name no document has exactly, and whether case would fix it."""
    names = docs.where(F.col("userName").isNotNull())
    exact = names.select(F.col("userName").alias("_n")).distinct()
    lowered = names.select(name_key("userName").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    b = bridge.where(F.col("social_profile_user_name").isNotNull()).select("id", "social_profile_user_name")
    missing = b.join(exact, b["social_profile_user_name"] == exact["_n"], "left_anti")
    j = missing.join(lowered, name_key(missing["social_profile_user_name"]) == lowered["_k"], "left")
    return j.select("id", "social_profile_user_name",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("case_insensitive_match"))


def unmatched_bridge_names_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return unmatched_bridge_names(cat.contact_social_profile(), cat.contact_profiles())


def cross_network_handles(profiles: DataFrame) -> DataFrame:
    """Case-insensitive handles present on two or more networks.

    The set of networks per handle is bounded by the number of networks, so
    collecting it per key stays small however many profiles share a handle.
    """
    g = profiles.where(F.col("username").isNotNull()).groupBy(name_key("username").alias("name_key")) \
        .agg(F.array_sort(F.collect_set("network")).alias("networks"),
             F.count(F.lit(1)).alias("profiles"))
    return g.where(F.size("networks") >= 2)


def cross_network_handles_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_network_handles(Catalog(spark, root).social_profile())


def auxiliary_contact_links(aux: DataFrame, profiles: DataFrame, bridge: DataFrame) -> DataFrame:
    """The product's own profiles linked to bridge rows through their social profile."""
    a = aux.select(F.col("id").alias("aux_id"), F.col("social_profile_id").alias("_a_sp"))
    p = profiles.select(F.col("id").alias("social_profile_id"), "network")
    b = bridge.select(F.col("id").alias("bridge_id"), F.col("social_profile_id").alias("_b_sp"),
                      "enriched_contact_id")
    ap = a.join(p, a["_a_sp"] == p["social_profile_id"], "inner")
    return ap.join(b, ap["social_profile_id"] == b["_b_sp"], "inner") \
        .select("aux_id", "social_profile_id", "network", "bridge_id", "enriched_contact_id")


def auxiliary_contact_links_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return auxiliary_contact_links(cat.auxiliary_profile(), cat.social_profile(), cat.contact_social_profile())


def bridge_name_normalisation_candidates(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bridge rows whose copied user name differs from the linked profile's handle only cosmetically.

    The bridge keeps a copy of the social profile's handle, and the exact
    name rule fails when the copy drifts. A row is a candidate for cleanup
    when the two names differ exactly but agree after trimming surrounding
    white space and ignoring case. ``difference`` says what differs:
    ``case``, ``space`` or ``case_and_space``. The profile side holds one
    row per id, so the join adds no rows.
    """
    b = bridge.select("id", "social_profile_id", "social_profile_user_name")
    p = profiles.select(F.col("id").alias("_sp"), F.col("username").alias("_handle"))
    j = b.join(p, b["social_profile_id"] == p["_sp"], "inner")
    copy, handle = F.col("social_profile_user_name"), F.col("_handle")
    difference = F.when(name_key(copy) == name_key(handle), "case") \
        .when(unicode_trim(copy) == unicode_trim(handle), "space").otherwise("case_and_space")
    return j.where((copy != handle) & (trimmed_name_key(copy) == trimmed_name_key(handle))) \
        .select("id", "social_profile_id", "social_profile_user_name", handle.alias("username"),
                difference.alias("difference"))


def bridge_name_normalisation_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return bridge_name_normalisation_candidates(cat.contact_social_profile(), cat.social_profile())
