-- Row count, column count and ordered column names of every source (DuckDB).
SELECT 'contact_mapping' AS source, (SELECT CAST(count(*) AS BIGINT) FROM contact_mapping) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'contact_mapping'
UNION ALL
SELECT 'contact_social_profile' AS source, (SELECT CAST(count(*) AS BIGINT) FROM contact_social_profile) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'contact_social_profile'
UNION ALL
SELECT 'social_profile' AS source, (SELECT CAST(count(*) AS BIGINT) FROM social_profile) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'social_profile'
UNION ALL
SELECT 'auxiliary_profile' AS source, (SELECT CAST(count(*) AS BIGINT) FROM auxiliary_profile) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'auxiliary_profile'
UNION ALL
SELECT 'contact_profiles' AS source, (SELECT CAST(count(*) AS BIGINT) FROM contact_profiles) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'contact_profiles'
