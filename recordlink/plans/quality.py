"""Data-quality and profiling jobs over the relational tables and the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.profile import inventory, null_profile, profile
from ..sources import schemas
from ..sources.tables import Catalog


def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every source by name, the collection read with ``location`` as text."""
    cat = Catalog(spark, root)
    out = {name: cat.read(name) for name in schemas.RELATIONAL_TABLES}
    out[schemas.COLLECTION] = cat.contact_profiles()
    return out


def source_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of every source."""
    return inventory(sources(spark, root))


def table_profile_job(spark: SparkSession, root: str, table: str = "auxiliary_profile") -> DataFrame:
    """Profile of one table."""
    return profile(Catalog(spark, root).read(table))


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column of every source, one aggregation pass per source."""
    frames = [null_profile(name, df) for name, df in sources(spark, root).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_mapping_rows(mapping: DataFrame, bridge: DataFrame) -> DataFrame:
    """Mapping rows that reach no bridge row: NULL key or unknown enriched contact."""
    known = bridge.where(F.col("enriched_contact_id").isNotNull()) \
        .select(F.col("enriched_contact_id").alias("_ec"))
    m = mapping.select("id", "enriched_contact_id")
    null_key = m.where(F.col("enriched_contact_id").isNull()).withColumn("reason", F.lit("null_key"))
    no_bridge = m.where(F.col("enriched_contact_id").isNotNull()) \
        .join(known, F.col("enriched_contact_id") == known["_ec"], "left_anti") \
        .withColumn("reason", F.lit("no_bridge"))
    return null_key.unionByName(no_bridge)


def orphan_mapping_rows_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return orphan_mapping_rows(cat.contact_mapping(), cat.contact_social_profile())


def dangling_social_profile_refs(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bridge rows pointing at a social profile id that does not exist."""
    ids = profiles.select(F.col("id").alias("_sp"))
    return bridge.where(F.col("social_profile_id").isNotNull()) \
        .join(ids, F.col("social_profile_id") == ids["_sp"], "left_anti") \
        .select("id", "social_profile_id")


def dangling_social_profile_refs_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return dangling_social_profile_refs(cat.contact_social_profile(), cat.social_profile())


def link_fanout_by_contact(mapping: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per enriched contact: mapping rows, bridge rows and the rows their join makes."""
    m = mapping.where(F.col("enriched_contact_id").isNotNull()).groupBy("enriched_contact_id") \
        .agg(F.count(F.lit(1)).alias("mapping_rows"))
    b = bridge.where(F.col("enriched_contact_id").isNotNull()) \
        .groupBy(F.col("enriched_contact_id").alias("_ec")).agg(F.count(F.lit(1)).alias("_b"))
    j = m.join(b, m["enriched_contact_id"] == b["_ec"], "left")
    bridge_rows = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return j.select("enriched_contact_id", F.col("mapping_rows").cast("bigint").alias("mapping_rows"),
                    bridge_rows.alias("bridge_rows"),
                    (F.col("mapping_rows") * bridge_rows).cast("bigint").alias("join_rows"))


def link_fanout_by_contact_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return link_fanout_by_contact(cat.contact_mapping(), cat.contact_social_profile())


def mapping_duplicate_pairs(mapping: DataFrame) -> DataFrame:
    """(contact, enriched contact) pairs mapped more than once, NULL as its own group."""
    g = mapping.groupBy("contact_id", "enriched_contact_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    return g.where(F.col("rows") >= 2)


def mapping_duplicate_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return mapping_duplicate_pairs(Catalog(spark, root).contact_mapping())


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def mapping_daily_counts(mapping: DataFrame) -> DataFrame:
    """New mappings per UTC day and the running total.

    The running sum is a window over the per-day counts, which hold one row
    per calendar day however large the table grows.
    """
    daily = mapping.where(F.col("created_at").isNotNull()).groupBy(utc_day("created_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("new_rows"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "new_rows", F.sum("new_rows").over(running).cast("bigint").alias("total_rows"))


def mapping_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return mapping_daily_counts(Catalog(spark, root).contact_mapping())
