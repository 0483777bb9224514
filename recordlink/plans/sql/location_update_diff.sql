-- What the location update would do to each bridge row (DuckDB).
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
                             ORDER BY pos, _id, updatedAt DESC NULLS LAST, location, city, country, state, original_location) = 1)
SELECT b.id, b.city AS old_city, w.city AS new_city,
       CASE WHEN w.userName IS NULL THEN 'none'
            WHEN b.city IS NOT DISTINCT FROM w.city AND b.country IS NOT DISTINCT FROM w.country
             AND b.state IS NOT DISTINCT FROM w.state AND b.original_location IS NOT DISTINCT FROM w.original_location
              THEN 'unchanged'
            WHEN w.city IS NULL AND w.country IS NULL AND w.state IS NULL AND w.original_location IS NULL THEN 'cleared'
            ELSE 'changed' END AS change
FROM contact_social_profile b LEFT JOIN w ON b.social_profile_user_name = w.userName
