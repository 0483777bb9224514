"""Jobs that read sources whole or write results out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import JdbcTarget, ParquetTarget, publish, write_partitioned
from ..sources.tables import Catalog, read_table
from ..workspace import new_run_folder
from .documents import flatten_locations

Target = ParquetTarget | JdbcTarget


def shared_id_matches(mapping: DataFrame, docs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Mapping rows, documents and bridge rows that share one numeric id.

    ``docs.id`` refers to bridge ids while mapping ids are an unrelated
    serial, so matches with the mapping are coincidental; all are kept.
    """
    m = mapping.select("id", "enriched_contact_id")
    d = docs.select(F.col("id").alias("_d_id"), F.col("_id").alias("doc_id"), "userName")
    b = bridge.select(F.col("id").alias("_b_id"), "social_profile_id", "social_profile_user_name")
    j = m.join(d, m["id"] == d["_d_id"], "inner").join(b, m["id"] == b["_b_id"], "inner")
    return j.select("id", "enriched_contact_id", "doc_id", "userName", "social_profile_id",
                    "social_profile_user_name")


def match_and_publish(mapping: DataFrame, docs: DataFrame, bridge: DataFrame, target: Target,
                      staging: str) -> DataFrame:
    """Replace the table ``target`` (``matched_data``) with the matches; read it back."""
    return publish(shared_id_matches(mapping, docs, bridge), target, staging)


def match_and_publish_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    out = out_dir or new_run_folder(spark, "match_and_publish")
    return match_and_publish(cat.contact_mapping(), cat.contact_profiles(), cat.contact_social_profile(),
                             ParquetTarget(f"{out}/matched_data"), f"{out}/staging")


def export_locations_by_country(docs: DataFrame, path: str) -> DataFrame:
    """Write the location elements to ``path`` partitioned by country; read them back."""
    elements = flatten_locations(docs).select("_id", "userName", "pos", "city", "country", "state",
                                              "original_location")
    return write_partitioned(elements, path, "country")


def export_locations_by_country_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_folder(spark, "export_locations_by_country")
    return export_locations_by_country(Catalog(spark, root).contact_profiles(), f"{out}/locations")


def relational_table_scan_job(spark: SparkSession, root: str, table: str = "contact_mapping",
                              **slicing) -> DataFrame:
    """Read a whole table with its declared schema, split across parallel tasks.

    ``root`` is a folder of Parquet datasets or a JDBC URL; ``slicing`` takes
    the options of ``read_table`` (properties, partition column, bounds,
    slice count, fetch size).
    """
    return read_table(spark, root, table, **slicing)


def document_collection_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the collection with its declared schema, ``location`` as text."""
    return Catalog(spark, root).contact_profiles()
