-- Before and after values of every location column the update changes (DuckDB).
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
  FROM e),
w AS (
  SELECT userName, city, country, state, original_location FROM el
  WHERE userName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userName
                             ORDER BY pos, _id, updatedAt DESC NULLS LAST, location, city, country, state, original_location) = 1),
j AS (SELECT b.*, w.city AS w_city, w.country AS w_country, w.state AS w_state,
             w.original_location AS w_original_location
      FROM contact_social_profile b JOIN w ON b.social_profile_user_name = w.userName)
SELECT id, 'city' AS column_name, city AS old_value, w_city AS new_value FROM j WHERE city IS DISTINCT FROM w_city
UNION ALL SELECT id, 'country', country, w_country FROM j WHERE country IS DISTINCT FROM w_country
UNION ALL SELECT id, 'state', state, w_state FROM j WHERE state IS DISTINCT FROM w_state
UNION ALL SELECT id, 'original_location', original_location, w_original_location FROM j
  WHERE original_location IS DISTINCT FROM w_original_location
