-- Row count, column count and column names of auxiliary_profile (DuckDB).
SELECT (SELECT CAST(count(*) AS BIGINT) FROM auxiliary_profile) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'auxiliary_profile'
