"""Match profiles that partners typed by hand to known social profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import name_key, trimmed_name_key
from ..operators.similar import similar_pairs
from ..sources.sinks import stage
from ..sources.tables import Catalog
from ..workspace import new_run_folder


def _shortened(key: Column) -> Column:
    """Hashes of a text and of every text that leaving out one character gives."""
    cuts = F.when(F.char_length(key) > 0, F.sequence(F.lit(1), F.char_length(key))) \
        .otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(key)), F.transform(cuts, lambda i: F.xxhash64(F.concat(
        F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.char_length(key)))))))


def _one_typo(a: Column, b: Column) -> Column:
    """Whether one character added, left out or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.char_length(a))) == b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def matching_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``name``, ``username`` and ``rule`` of two tables of distinct names, ``name`` and ``username``.

    A name uses only the first rule that finds any: ``exact``, ``case``,
    ``space`` (also ignoring surrounding white space) and ``typo``. The first
    three come from one join, since names equal by a strict rule are equal by
    the loosest. Two names that are one typo apart share a text that is at most
    one character shorter, which makes the last rule an equi-join whose
    candidates are then confirmed.
    """
    run = new_run_folder(names.sparkSession, "matching_names")
    names = stage(names.where("name IS NOT NULL").withColumn("key", trimmed_name_key("name")), f"{run}/names")
    known = stage(known.where("username IS NOT NULL").withColumn("known_key", trimmed_name_key("username")),
                  f"{run}/known")
    rank = F.when(F.col("name") == F.col("username"), 1) \
        .when(name_key("name") == name_key("username"), 2).otherwise(3)
    equal = names.join(known, F.col("key") == F.col("known_key")).select("name", "username", rank.alias("rank")) \
        .withColumn("first", F.min("rank").over(Window.partitionBy("name"))).where("rank = first") \
        .select("name", "username", F.element_at(F.array(*map(F.lit, ["exact", "case", "space"])), F.col("rank"))
                .alias("rule"))

    known_keys = known.select("known_key").distinct()
    left = names.select("key").distinct().join(known_keys, F.col("key") == F.col("known_key"), "left_anti")
    typos = left.select("key", F.explode(_shortened(F.col("key"))).alias("part")) \
        .join(known_keys.select("known_key", F.explode(_shortened(F.col("known_key"))).alias("part")), "part") \
        .where(_one_typo(F.col("key"), F.col("known_key"))).select("key", "known_key").distinct()
    typed = names.join(typos, "key").join(known, "known_key").select("name", "username", F.lit("typo").alias("rule"))
    return equal.unionByName(typed)


def partner_profile_matching(partners: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every partner row with each social profile that its user name matches.

    Names are matched once per distinct spelling. Profiles that share a user
    name are all returned; a partner row that matches none keeps one row with
    a NULL ``social_profile_id`` and the rule ``none``.
    """
    p = partners.select("id", F.col("userName").alias("_name"))
    s = profiles.select(F.col("id").alias("social_profile_id"), F.col("username").alias("_username"))
    matches = stage(matching_names(p.select(F.col("_name").alias("name")).distinct(),
                                   s.select(F.col("_username").alias("username")).distinct()),
                    new_run_folder(partners.sparkSession, "partner_profile_matching"))
    found = p.join(matches, F.col("_name") == F.col("name")).join(s, F.col("username") == F.col("_username")) \
        .select("id", "social_profile_id", "rule")
    names = matches.select("name").distinct()
    rest = p.join(names, F.col("_name") == F.col("name"), "left_anti") \
        .select("id", F.lit(None).cast("bigint").alias("social_profile_id"), F.lit("none").alias("rule"))
    return found.unionByName(rest)


def partner_profile_matching_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return partner_profile_matching(cat.partner_profiles(), cat.social_profile())


# --- names that are spelled alike ---------------------------------------------------

def similar_display_names(profiles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of different display names that share many runs of three characters.

    People use one name in several spellings, so these are candidates for
    profiles of one person whose user names differ. Case and surrounding white
    space don't count, and names of fewer than three characters are left out.
    Returns ``name_a``, ``name_b``, ``similarity`` and the number of profiles with
    each name. A long name or one that very many profiles share costs no more than
    others, since names are compared once per spelling.
    """
    run = new_run_folder(profiles.sparkSession, "similar_display_names")
    name = F.col("name")
    names = stage(profiles.select(trimmed_name_key("display_name").alias("name")).where(F.char_length(name) >= 3)
                  .groupBy("name").agg(F.count(F.lit(1)).alias("profiles")), f"{run}/names")
    parts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(name) - 2),
                                         lambda i: F.substring(name, i, F.lit(3))))
    pairs = stage(similar_pairs(names.select(name.alias("id"), parts.alias("elements")), threshold, run), f"{run}/pairs")
    for side in "ab":
        pairs = pairs.join(names.select(name.alias(side), F.col("profiles").alias(f"profiles_{side}")), side)
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "similarity", "profiles_a", "profiles_b")


def similar_display_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_display_names(Catalog(spark, root).social_profile())
