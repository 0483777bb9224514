"""Identity clusters and merge components by transitive closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..operators.graph import bipartite_cores, connected_components, star_edges, with_component_size
from ..sources.sinks import stage
from ..sources.tables import Catalog
from ..workspace import new_run_folder


def contact_identity_clusters(bridge: DataFrame) -> DataFrame:
    """Enriched contacts joined by a shared social profile or case-insensitive name.

    Each shared key links its contacts to the key's smallest contact (a star),
    so a generic name shared by many contacts adds one edge per contact, not
    one per pair.
    """
    rows = bridge.where(F.col("enriched_contact_id").isNotNull()).select(
        "enriched_contact_id", "social_profile_id", name_key("social_profile_user_name").alias("_key"))
    edges = star_edges(rows, "enriched_contact_id", "social_profile_id") \
        .unionByName(star_edges(rows, "enriched_contact_id", "_key"))
    nodes = rows.select(F.col("enriched_contact_id").alias("node"))
    comp = with_component_size(connected_components(nodes, edges))
    return comp.select(F.col("node").alias("enriched_contact_id"), F.col("component").alias("cluster_id"),
                       F.col("size").cast("bigint").alias("cluster_size"))


def contact_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_identity_clusters(Catalog(spark, root).contact_social_profile())


def contact_merge_components(mapping: DataFrame) -> DataFrame:
    """Product contacts tied together through shared enriched contacts.

    The graph has contacts and enriched contacts as two node kinds; linking
    every contact of an enriched contact to that group's smallest contact
    keeps the same components over contacts alone.
    """
    rows = mapping.where(F.col("contact_id").isNotNull()).select("contact_id", "enriched_contact_id")
    edges = star_edges(rows, "contact_id", "enriched_contact_id")
    nodes = rows.select(F.col("contact_id").alias("node"))
    comp = with_component_size(connected_components(nodes, edges))
    return comp.select(F.col("node").alias("contact_id"), F.col("component").alias("component_id"),
                       F.col("size").cast("bigint").alias("component_size"))


def contact_merge_components_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_merge_components(Catalog(spark, root).contact_mapping())


def contact_cores(mapping: DataFrame) -> DataFrame:
    """Split groups of contacts that chance links hold together into well-supported ones.

    ``core`` says how well a contact is supported: it belongs to a set of contacts
    and enriched contacts in which each has at least so many links. ``group_id``
    is the smallest contact of its group after everything supported less is
    peeled off, and ``group_size`` the number of contacts in that group. A
    contact without links has core 0 and is alone.
    """
    run = new_run_folder(mapping.sparkSession, "contact_cores")
    links = stage(mapping.where("contact_id IS NOT NULL AND enriched_contact_id IS NOT NULL")
                  .select("contact_id", "enriched_contact_id").distinct(), f"{run}/links")
    # One copy of a link for each core that it is in: all levels are connected in one run.
    levels = stage(bipartite_cores(links, "contact_id", "enriched_contact_id")
                   .select(F.struct("level", "contact_id").alias("contact"),
                           F.struct("level", "enriched_contact_id").alias("shared")), f"{run}/levels")
    groups = with_component_size(connected_components(levels.select(F.col("contact").alias("node")),
                                                      star_edges(levels, "contact", "shared")))
    # A contact's core is the highest level that it is in.
    grouped = groups.groupBy("node.contact_id") \
        .agg(F.max(F.struct("node.level", "component.contact_id", "size")).alias("_top")) \
        .select("contact_id", F.col("_top.level").alias("core"), F.col("_top.contact_id").alias("group_id"),
                F.col("_top.size").alias("group_size"))
    alone = mapping.where("contact_id IS NOT NULL").select("contact_id").distinct().join(links, "contact_id", "left_anti") \
        .select("contact_id", F.lit(0).cast("bigint").alias("core"), F.col("contact_id").alias("group_id"),
                F.lit(1).cast("bigint").alias("group_size"))
    return grouped.unionByName(alone)


def contact_cores_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_cores(Catalog(spark, root).contact_mapping())
