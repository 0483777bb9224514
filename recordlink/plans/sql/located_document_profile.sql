-- Profile of the documents with a location, array flag included (DuckDB).
SELECT (SELECT CAST(count(*) AS BIGINT) FROM contact_profiles WHERE location IS NOT NULL) AS row_count,
       CAST(count(*) + 1 AS INTEGER) AS column_count,
       string_agg(column_name, ', ' ORDER BY ordinal_position) || ', location_is_array' AS column_names
FROM information_schema.columns WHERE table_name = 'contact_profiles'
