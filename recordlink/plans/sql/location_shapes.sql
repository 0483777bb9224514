-- Documents and elements per shape of the location text (DuckDB).
WITH s AS (
  SELECT CASE
           WHEN location IS NULL THEN 'null'
           WHEN length(location) = 0 THEN 'empty'
           WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN CASE WHEN json_array_length(location) > 0 THEN 'array' ELSE 'empty_array' END
           WHEN starts_with(location, '[') THEN 'bad_array'
           WHEN starts_with(location, '{') THEN 'object'
           WHEN regexp_matches(location, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\[{]') THEN 'padded_json'
           ELSE 'text' END AS shape,
         CASE WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN json_array_length(location) ELSE 0 END AS n
  FROM contact_profiles)
SELECT shape, CAST(count(*) AS BIGINT) AS documents, CAST(sum(n) AS BIGINT) AS elements FROM s GROUP BY shape
