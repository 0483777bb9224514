-- Every bridge row with every location element of documents whose userName equals its user name exactly (DuckDB).
WITH d AS (
  SELECT _id, id, userName, updatedAt, location,
         CASE WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN json_extract(location, '$[*]') END AS items
  FROM contact_profiles),
e AS (SELECT *, unnest(generate_series(0, len(items) - 1)) AS pos FROM d WHERE items IS NOT NULL),
el AS (
  SELECT _id, id, userName, updatedAt, location, CAST(pos AS INTEGER) AS pos,
         json_extract_string(items[pos + 1], '$.city') AS city,
         json_extract_string(items[pos + 1], '$.country') AS country,
         json_extract_string(items[pos + 1], '$.state') AS state,
         json_extract_string(items[pos + 1], '$.default') AS original_location
  FROM e)
SELECT b.id, el.city, el.country, el.state, el.original_location
FROM contact_social_profile b LEFT JOIN el ON b.social_profile_user_name = el.userName
