"""User-name keys: full Unicode lower case and White_Space trimming."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordlink.functions.names import name_key, trimmed_name_key, unicode_trim
from recordlink.sources.tables import Catalog


def test_full_unicode_lower_case(spark):
    df = spark.createDataFrame([("İstanbul",), ("ΟΔΟΣ",), ("Straße",), ("ANN ",), (None,)], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == ["i\u0307stanbul", "οδος", "straße", "ann ", None]


def test_trim_removes_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame([("\u00a0 ann\u2003",), ("a b",), ("\tAnn\n",)], "n string")
    assert [r[0] for r in df.select(unicode_trim("n")).collect()] == ["ann", "a b", "Ann"]
    assert [r[0] for r in df.select(trimmed_name_key("n")).collect()] == ["ann", "a b", "ann"]


def test_spark_lower_matches_python_on_every_name(spark, sf01, odd):
    for folder in (sf01, odd):
        cat = Catalog(spark, folder)
        names = cat.social_profile().select(F.col("username").alias("n")) \
            .unionByName(cat.contact_profiles().select(F.col("userName").alias("n"))) \
            .unionByName(cat.contact_social_profile().select(F.col("social_profile_user_name").alias("n"))) \
            .where(F.col("n").isNotNull()).distinct()
        for n, key in names.select("n", name_key("n")).collect():
            assert key == n.lower(), n
