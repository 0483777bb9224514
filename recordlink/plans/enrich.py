"""Enrich bridge rows with document locations and update them.

The bridge table ``contact_social_profile`` carries four location columns
(``city``, ``country``, ``state``, ``original_location``). Documents of the
collection carry location arrays as JSON text. These jobs attach document
locations to bridge rows by user name, choose one winning location per user
name, and apply it as a keyed update published through a durable staging
copy.

The winner for a user name is the element with the smallest position, then
the smallest document ``_id``, then the latest ``updatedAt``, then the
smallest location text.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import LOCATION_COLUMNS, location_elements
from ..functions.names import name_key
from ..operators.profile import profile
from ..operators.update import descending, first_per_key, keyed_update
from ..sources.sinks import JdbcTarget, ParquetTarget, append_rows, finish_publish, publish, stage
from ..sources.tables import Catalog
from ..workspace import exists, new_run_folder
from .documents import flatten_locations

Target = ParquetTarget | JdbcTarget

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, root: str):
    cat = Catalog(spark, root)
    return cat.contact_social_profile(), cat.contact_profiles()


def _location_nulls() -> list:
    return [F.lit(None).cast("string").alias(c) for c in LOCATION_COLUMNS]


# --- attaching locations --------------------------------------------------------

def enrich_locations(bridge: DataFrame, docs: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Every bridge row with every matching location element (left join).

    A bridge row without a match keeps one row of NULL locations; repeated
    document rows multiply matches.

    Written as an inner join plus an anti join rather than one left join: a
    generic handle can hold a large share of all elements, and adaptive
    execution can split a skewed partition on either side of an inner join
    but only on the preserved side of an outer one. The anti join meets one
    row per distinct name, so it has no skew of its own.
    """
    elements = flatten_locations(docs).select("userName", *LOCATION_COLUMNS)
    b = bridge.select("id", "social_profile_user_name")
    key = name_key if ignore_case else (lambda c: c)
    matched = b.join(elements, key(b["social_profile_user_name"]) == key(elements["userName"]), "inner") \
        .select("id", *LOCATION_COLUMNS)
    names = elements.select(key(F.col("userName")).alias("_name")).distinct()
    unmatched = b.join(names, key(b["social_profile_user_name"]) == names["_name"], "left_anti") \
        .select("id", *_location_nulls())
    return matched.unionByName(unmatched)


def enrich_all_locations_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return enrich_locations(bridge, docs)


def enrich_locations_ignore_case_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return enrich_locations(bridge, docs, ignore_case=True)


def user_name_lookup(bridge: DataFrame, user_name: str) -> DataFrame:
    """The bridge row with the smallest id among exact matches of ``user_name``."""
    return bridge.where(F.col("social_profile_user_name") == F.lit(user_name)).orderBy("id").limit(1)


# --- choosing one location per user name ----------------------------------------

def location_candidates(docs: DataFrame) -> DataFrame:
    """Location elements of documents with a user name, with their tie-break fields."""
    named = docs.where(F.col("userName").isNotNull())
    return location_elements(named, ["userName", "_id", "updatedAt", "location"])


def winner_order() -> list:
    return [F.col("pos"), F.col("_id"), descending("updatedAt"), F.col("location")]


def location_winners(docs: DataFrame) -> DataFrame:
    """One winning location element per user name (``userName`` + four columns)."""
    return first_per_key(location_candidates(docs), ["userName"], winner_order(), LOCATION_COLUMNS)


def apply_winners(bridge: DataFrame, winners: DataFrame, clear_missing: bool = False) -> DataFrame:
    """Set the four location columns of bridge rows whose user name has a winner."""
    return keyed_update(bridge, winners, "social_profile_user_name", "userName", LOCATION_COLUMNS,
                        clear_missing=clear_missing, check_unique=False)


def keyed_location_update(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """The bridge table with each user name's winning location applied."""
    return apply_winners(bridge, location_winners(docs))


def keyed_location_update_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return keyed_location_update(bridge, docs)


def with_winner(bridge: DataFrame, winners: DataFrame) -> DataFrame:
    """Bridge rows with their name's winner as ``_w_<column>``; ``_w`` is NULL without one."""
    w = winners.select(
        F.col("userName").alias("_w_name"), *[F.col(c).alias(f"_w_{c}") for c in LOCATION_COLUMNS],
        F.lit(True).alias("_w"))
    return bridge.join(w, bridge["social_profile_user_name"] == w["_w_name"], "left")


def unchanged() -> Column:
    """Whether a row of ``with_winner`` already has its winner's values, NULL equal to NULL."""
    same = F.lit(True)
    for c in LOCATION_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return same


def location_update_diff(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Dry run: what the update would do to each bridge row.

    ``change`` is ``none`` (no winner or NULL name), ``unchanged`` (winner
    equals the current values, NULL equal to NULL), ``cleared`` (winner is all
    NULL and some current value is not) or ``changed``.
    """
    j = with_winner(bridge, location_winners(docs))
    all_null = None
    for c in LOCATION_COLUMNS:
        n = F.col(f"_w_{c}").isNull()
        all_null = n if all_null is None else all_null & n
    change = (F.when(F.col("_w").isNull(), "none").when(unchanged(), "unchanged")
              .when(all_null, "cleared").otherwise("changed"))
    return j.select("id", F.col("city").alias("old_city"), F.col("_w_city").alias("new_city"),
                    change.alias("change"))


def location_update_diff_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return location_update_diff(bridge, docs)


def update_audit_log(bridge: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per bridge row and location column the update changes: old and new values.

    Old and new values come from the update's own join of the bridge to the
    winners, so the bridge is joined once.
    """
    j = with_winner(bridge.select("id", "social_profile_user_name", *LOCATION_COLUMNS), winners)
    matched = F.col("_w").isNotNull()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                 F.when(matched, F.col(f"_w_{c}")).otherwise(F.col(c)).alias("new_value"))
        for c in LOCATION_COLUMNS])).alias("_p")
    return j.select("id", pairs).select("id", "_p.*") \
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def update_audit_log_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the updated bridge table to ``out_dir`` and write the audit log next to it."""
    bridge, docs = _tables(spark, root)
    out = out_dir or new_run_folder(spark, "update_audit_log")
    winners = stage(location_winners(docs), f"{out}/winners")
    log_rows = stage(update_audit_log(bridge, winners), f"{out}/update_audit_log")
    publish(apply_winners(bridge, winners), ParquetTarget(f"{out}/contact_social_profile"), f"{out}/publish")
    return log_rows


def contact_primary_location(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """One location per enriched contact: the winner of its smallest enrichable bridge row."""
    w = location_winners(docs)
    rows = bridge.where(F.col("enriched_contact_id").isNotNull()) \
        .select("id", "enriched_contact_id", "social_profile_user_name") \
        .join(w, F.col("social_profile_user_name") == w["userName"], "inner")
    return first_per_key(rows, ["enriched_contact_id"], [F.col("id")], LOCATION_COLUMNS)


def contact_primary_location_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return contact_primary_location(bridge, docs)


# --- summaries through the locations ------------------------------------------

def country_contact_counts(bridge: DataFrame, docs: DataFrame) -> DataFrame:
    """Per country: distinct enriched contacts, distinct bridge rows, and pairs.

    Elements are first counted per (user name, country), so the join meets
    one row per name and country instead of one per element and the fan-out
    of popular names is never materialised; ``pairs`` is the sum of those
    counts over the joined bridge rows.
    """
    per_name = flatten_locations(docs).where(F.col("country").isNotNull()) \
        .groupBy("userName", "country").agg(F.count(F.lit(1)).alias("_n"))
    b = bridge.select("id", "enriched_contact_id", "social_profile_user_name")
    j = b.join(per_name, b["social_profile_user_name"] == per_name["userName"], "inner")
    return j.groupBy("country").agg(
        F.count_distinct("enriched_contact_id").alias("contacts"),
        F.count_distinct("id").alias("bridge_rows"),
        F.sum("_n").cast("bigint").alias("pairs"))


def country_contact_counts_job(spark: SparkSession, root: str) -> DataFrame:
    bridge, docs = _tables(spark, root)
    return country_contact_counts(bridge, docs)


def enrichment_coverage_by_network(bridge: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Per network: linked bridge rows, those the documents can enrich, and the share."""
    names = flatten_locations(docs).select(F.col("userName").alias("_name")).distinct() \
        .withColumn("_hit", F.lit(1))
    bp = bridge.select("social_profile_id", "social_profile_user_name") \
        .join(profiles.select("id", "network"), F.col("social_profile_id") == F.col("id"), "inner")
    j = bp.join(names, bp["social_profile_user_name"] == names["_name"], "left")
    agg = j.groupBy("network").agg(F.count(F.lit(1)).alias("bridge_rows"),
                                   F.count("_hit").alias("enriched_rows"))
    return agg.select("network", "bridge_rows", "enriched_rows",
                      (F.col("enriched_rows") / F.col("bridge_rows")).cast("double").alias("coverage"))


def enrichment_coverage_by_network_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return enrichment_coverage_by_network(cat.contact_social_profile(), cat.social_profile(),
                                          cat.contact_profiles())


# --- staged updates with a durable copy -------------------------------------------

def first_element_text() -> Column:
    """The whole location text beside a document's first element, NULL beside the others.

    It decides between copies of one document. A name's winner is always a first element.
    """
    return F.when(F.col("pos") == 0, F.col("location")).alias("location")


def staging_rows(bridge: DataFrame, docs: DataFrame, per_name: bool = False) -> DataFrame:
    """Candidate rows for staging: each exactly matching location element.

    By default one row per bridge row and element, as a staging table of
    candidate rows per bridge row holds them. With ``per_name`` the bridge
    side is first reduced to its distinct user names, so each element is
    staged once per name: enough to choose a name's winner, and linear in the
    elements even when one name sits on a large share of the bridge rows. These
    rows also have the ``location`` text that ``staged_winners`` needs.
    """
    elements = location_elements(docs.where(F.col("userName").isNotNull()),
                                 ["userName", "_id", "updatedAt", "location"])
    b = bridge.select("social_profile_user_name").where(F.col("social_profile_user_name").isNotNull())
    if per_name:
        b = b.distinct()
    j = b.join(elements, b["social_profile_user_name"] == elements["userName"], "inner")
    return j.select("social_profile_user_name", "pos", F.col("_id").alias("doc_id"), "updatedAt",
                    *LOCATION_COLUMNS, *([first_element_text()] if per_name else []))


def staged_winners(staged: DataFrame) -> DataFrame:
    """Winning row per user name of those staged per name, in the shape ``apply_winners`` expects."""
    order = [F.col("pos"), F.col("doc_id"), descending("updatedAt"), F.col("location")]
    w = first_per_key(staged, ["social_profile_user_name"], order, LOCATION_COLUMNS)
    return w.withColumnRenamed("social_profile_user_name", "userName")


def append_staging(bridge: DataFrame, docs: DataFrame, staging: Target, per_name: bool = False) -> None:
    """Append this run's candidate rows to ``staging``, creating it when absent."""
    append_rows(staging_rows(bridge, docs, per_name=per_name), staging)


def staging_append_job(spark: SparkSession, root: str, staging_path: str | None = None) -> DataFrame:
    """Append the candidates once to a fresh staging table and read it back."""
    bridge, docs = _tables(spark, root)
    target = ParquetTarget(staging_path or f"{new_run_folder(spark, 'staging_append')}/staging")
    append_staging(bridge, docs, target)
    return target.read(spark)


def staged_location_update(target: Target, docs: DataFrame, run_folder: str,
                           clear_missing: bool = False) -> DataFrame:
    """Stage candidates for this run, apply them as a keyed update, publish.

    The staging table lives in ``run_folder/staging``; the published result
    passes through ``run_folder/publish``. Returns the target as read back.
    Called again with the folder of a run that stopped while it replaced the
    target, it completes that run.
    """
    spark = docs.sparkSession
    if finish_publish(spark, target, f"{run_folder}/publish"):
        return target.read(spark)
    bridge = target.read(spark)
    staging = ParquetTarget(f"{run_folder}/staging")
    append_staging(bridge, docs, staging, per_name=True)
    updated = apply_winners(bridge, staged_winners(staging.read(spark)), clear_missing=clear_missing)
    return publish(updated, target, f"{run_folder}/publish")


def _state_path(run_folder: str) -> str:
    return f"{run_folder}/_state"


def _phases(spark: SparkSession, run_folder: str) -> set[str]:
    if not exists(spark, _state_path(run_folder)):  # a fresh run
        return set()
    return {r.phase for r in spark.read.schema("phase string").json(_state_path(run_folder)).collect()}


def _record_phase(spark: SparkSession, run_folder: str, phase: str) -> None:
    spark.createDataFrame([(phase,)], "phase string").coalesce(1) \
        .write.mode("append").json(_state_path(run_folder))


def resumable_location_update(target: Target, docs: DataFrame, run_folder: str) -> DataFrame:
    """A staged location update that can be resumed after it stopped.

    Run state is a small append-only log in ``run_folder/_state`` with the
    phases ``staged`` and ``published``. A staging area without the
    ``staged`` record is incomplete and is rebuilt from scratch (overwritten,
    never appended to); a complete one is reused. A published run is not
    published again, and one that stopped while it replaced the target is
    completed from its full copy. The update itself is a keyed set of values, so
    repeating it gives the same table and no staged row is applied twice.
    """
    spark = docs.sparkSession
    phases = _phases(spark, run_folder)
    if "published" in phases:
        return target.read(spark)
    if finish_publish(spark, target, f"{run_folder}/publish"):
        _record_phase(spark, run_folder, "published")
        return target.read(spark)
    staging_path = f"{run_folder}/staging"
    if "staged" not in phases:
        stage(staging_rows(target.read(spark), docs, per_name=True), staging_path)
        _record_phase(spark, run_folder, "staged")
    bridge = target.read(spark)
    updated = apply_winners(bridge, staged_winners(spark.read.parquet(staging_path)))
    out = publish(updated, target, f"{run_folder}/publish")
    _record_phase(spark, run_folder, "published")
    return out


def incremental_location_refresh(target: Target, docs: DataFrame, state_folder: str,
                                 run_folder: str, since=None) -> DataFrame:
    """Refresh only the user names whose documents changed after ``since``.

    Without ``since`` the high-water mark of the previous run is read from
    ``state_folder``; on the first run all documents count as changed. The
    largest ``updatedAt`` is read first and, after the update, appended to the
    state as the next mark; documents that arrive meanwhile wait for the next run.
    Winners come from all documents of the changed names, and only those
    documents are parsed.
    """
    spark = docs.sparkSession
    finish_publish(spark, target, f"{run_folder}/publish")
    if since is None and exists(spark, state_folder):
        since = spark.read.schema("high_water_mark timestamp").parquet(state_folder) \
            .agg(F.max("high_water_mark")).first()[0]
    mark = docs.agg(F.max("updatedAt")).first()[0]
    if mark is not None:
        docs = docs.where(F.col("updatedAt").isNull() | (F.col("updatedAt") <= F.lit(mark)))
    changed = docs.where(F.col("userName").isNotNull())
    if since is not None:
        changed = changed.where(F.col("updatedAt") > F.lit(since))
    changed_names = changed.select(F.col("userName").alias("_changed")).distinct()
    # A name's winner depends only on that name's documents, so only those are parsed.
    affected = docs.join(changed_names, docs["userName"] == changed_names["_changed"], "left_semi")
    winners = location_winners(affected)
    bridge = target.read(spark)
    out = publish(apply_winners(bridge, winners), target, f"{run_folder}/publish")
    if mark is not None:
        spark.createDataFrame([(mark,)], "high_water_mark timestamp").write.mode("append").parquet(state_folder)
    return out


def enrich_one_user(target: Target, docs: DataFrame, user_name: str, run_folder: str) -> DataFrame:
    """Look up one user's bridge row, attach its locations, write the winner back.

    Returns the row's id with each location element of the user's documents
    (one row of NULLs when there is none, no rows when the name is unknown).
    The rows are saved before the target is replaced, so the result stays
    readable after the write. Only the chosen row changes, and only when an
    element exists. Called again with the folder of a run that stopped while it
    replaced the target, it completes that run.
    """
    spark = docs.sparkSession
    if finish_publish(spark, target, f"{run_folder}/publish"):
        return spark.read.parquet(f"{run_folder}/rows")
    bridge = target.read(spark)
    chosen = user_name_lookup(bridge, user_name)
    shown = profile(chosen).first()
    log.info("selected rows: %d; columns (%d): %s", shown.row_count, shown.column_count, shown.column_names)
    user_docs = docs.where(F.col("userName") == F.lit(user_name))
    elements = location_elements(user_docs, ["userName", "_id", "updatedAt", "location"])
    rows = chosen.select("id", "social_profile_user_name") \
        .join(elements, F.col("social_profile_user_name") == elements["userName"], "left") \
        .select("id", *LOCATION_COLUMNS)
    result = stage(rows, f"{run_folder}/rows")
    best = first_per_key(elements, ["userName"], winner_order(), LOCATION_COLUMNS)
    best_for_row = chosen.select("id", "social_profile_user_name") \
        .join(best, F.col("social_profile_user_name") == best["userName"], "inner") \
        .select("id", *LOCATION_COLUMNS)
    updated = keyed_update(bridge, best_for_row, "id", "id", LOCATION_COLUMNS, check_unique=False)
    publish(updated, target, f"{run_folder}/publish")
    return result
