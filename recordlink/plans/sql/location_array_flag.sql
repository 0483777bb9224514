-- Documents with a location and whether the text starts with '[' (DuckDB).
SELECT _id, userName, location, coalesce(substr(location, 1, 1) = '[', false) AS location_is_array
FROM contact_profiles WHERE location IS NOT NULL
