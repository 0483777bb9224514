"""Declared schemas of the sources.

Reading with a declared schema instead of inferring one keeps plans stable
when a source drifts, avoids a full pass over the data for inference, and for
the document collection pins ``location`` to text whatever JSON type a
document stores there.
"""

from pyspark.sql import types as T

CONTACT_MAPPING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("enriched_contact_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

CONTACT_SOCIAL_PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("enriched_contact_id", T.LongType()),
    T.StructField("social_profile_id", T.LongType()),
    T.StructField("social_profile_user_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("original_location", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SOCIAL_PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("profile_url", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

AUXILIARY_PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("social_profile_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("followers", T.LongType()),
])

CONTACT_PROFILES = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("fullName", T.StringType()),
    T.StructField("emails", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])),
    T.StructField("updatedAt", T.TimestampType()),
])

PROFILE_CHANGES = T.StructType([
    T.StructField("resume_token", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("cluster_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

PARTNER_PROFILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("fullName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

# The relational tables, in the order the inventory reports them.
RELATIONAL_TABLES = {
    "contact_mapping": CONTACT_MAPPING,
    "contact_social_profile": CONTACT_SOCIAL_PROFILE,
    "social_profile": SOCIAL_PROFILE,
    "auxiliary_profile": AUXILIARY_PROFILE,
}

COLLECTION = "contact_profiles"
CHANGE_FEED = "profile_changes"

ALL_SCHEMAS = {
    **RELATIONAL_TABLES,
    COLLECTION: CONTACT_PROFILES,
    CHANGE_FEED: PROFILE_CHANGES,
    "partner_profiles": PARTNER_PROFILES,
}
