-- One current row per document id (DuckDB).
SELECT _id, id, userName, location, updatedAt FROM contact_profiles
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, location ASC NULLS FIRST,
                                                    userName ASC NULLS FIRST, id ASC NULLS FIRST) = 1
