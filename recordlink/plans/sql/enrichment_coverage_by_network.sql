-- Share of linked bridge rows the document locations can enrich, per network (DuckDB).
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
names AS (SELECT DISTINCT userName FROM el WHERE userName IS NOT NULL),
j AS (SELECT p.network, b.social_profile_user_name IN (SELECT userName FROM names) AS hit
      FROM contact_social_profile b JOIN social_profile p ON b.social_profile_id = p.id)
SELECT network, CAST(count(*) AS BIGINT) AS bridge_rows, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS enriched_rows,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS coverage
FROM j GROUP BY network
