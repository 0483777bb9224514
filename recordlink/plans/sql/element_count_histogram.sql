-- Document rows per number of location elements (DuckDB).
SELECT CAST(CASE WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN json_array_length(location) ELSE 0 END AS INTEGER) AS n,
       CAST(count(*) AS BIGINT) AS documents
FROM contact_profiles GROUP BY 1
