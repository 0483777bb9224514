-- Documents whose location looks like JSON but cannot be used, with the reason (DuckDB).
SELECT _id, location,
       CASE WHEN starts_with(location, '[') THEN 'malformed_array'
            WHEN starts_with(location, '{') THEN 'object'
            ELSE 'leading_space' END AS reason
FROM contact_profiles
WHERE (starts_with(location, '[') AND NOT coalesce(
        CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY'
             THEN coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
        END, false))
   OR starts_with(location, '{')
   OR regexp_matches(location, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\[{]')
