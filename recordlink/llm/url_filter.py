"""URL filtering by hashed host-suffix and path-prefix expressions.

A rule names a host (with all its subdomains) and the start of a path. Every
URL is expanded into the expressions that could equal a rule: each suffix of
its host with each prefix of its path that is as long as some rule's path. The
expressions meet the rules in an equi-join on the first four bytes of their
SHA-256 digests; the full digests then confirm a match, and the longest
matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Run, read

#: Host, path and verdict of the rules that ``filter_urls_job`` applies.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Verdict on a URL that no rule fits.
DEFAULT = "allow"
_PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the first ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's. Of several, the one with the most characters wins,
    then the one with the longer host, then ``block``. Returns one row per input
    row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, or
    NULL) and ``verdict`` (that of the rule, or ``default``).

    A NULL URL, or one without ``://``, has an empty host and path, which no
    rule fits. Rules with a NULL are ignored.
    """
    run = Run(pages.sparkSession, "filter_urls")
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).distinct().collect())
    parts = pages.select("page_id", "url").withColumn("host", host_of(F.col("url"))) \
        .withColumn("path", path_of(F.col("url")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                        lambda n: n <= F.char_length("path"))
    expressions = parts.select("host", "path").where("host <> ''").distinct() \
        .withColumn("suffix", F.explode(suffixes)).withColumn("length", F.explode(prefixes)) \
        .withColumn("digest", _digest(F.col("suffix"), F.expr("left(path, length)")))
    hashed = rules.select(_digest(F.col("host"), F.col("path")).alias("rule_digest"),
                          F.struct(F.char_length(F.concat("host", "path")).alias("length"),
                                   F.char_length("host").alias("host_length"),
                                   (F.col("verdict") == "block").alias("blocks"),
                                   F.concat("host", "path").alias("rule"), "verdict").alias("fit"))
    matches = expressions.withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS)) \
        .join(hashed.withColumn("short", F.substring("rule_digest", 1, _PREFIX_DIGITS)), "short") \
        .where("digest = rule_digest") \
        .groupBy("host", "path").agg(F.max("fit").alias("fit"))
    judged = run.saved(matches.select("host", "path", "fit.rule", "fit.verdict"), "judged")
    return parts.drop("url").join(judged, ["host", "path"], "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URLs of all pages by ``RULES``."""
    return filter_urls(read(spark, root, "pages"),
                       spark.createDataFrame(RULES, "host string, path string, verdict string"))
