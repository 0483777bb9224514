-- One record per enriched contact, from all sources (DuckDB).
WITH location AS (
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
SELECT b.enriched_contact_id, w.city, w.country, w.state, w.original_location
FROM contact_social_profile b JOIN w ON b.social_profile_user_name = w.userName
WHERE b.enriched_contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.enriched_contact_id ORDER BY b.id) = 1
),
bridge AS (SELECT DISTINCT enriched_contact_id AS c, id, social_profile_id FROM contact_social_profile
           WHERE enriched_contact_id IS NOT NULL),
contacts AS (SELECT enriched_contact_id AS c FROM contact_mapping WHERE enriched_contact_id IS NOT NULL
             UNION SELECT c FROM bridge),
mapped AS (SELECT enriched_contact_id AS c, count(DISTINCT contact_id) AS n FROM contact_mapping GROUP BY ALL),
handles AS (
  SELECT c, list_sort(list(DISTINCT network) FILTER (network IS NOT NULL)) AS networks,
         list_sort(list(DISTINCT username) FILTER (username IS NOT NULL)) AS usernames, max(followers) AS followers
  FROM bridge JOIN social_profile p ON social_profile_id = p.id
  LEFT JOIN auxiliary_profile a ON a.social_profile_id = p.id GROUP BY c),
papers AS (SELECT c, count(DISTINCT _id) AS n FROM bridge JOIN contact_profiles d ON bridge.id = d.id GROUP BY c),
mails AS (
  SELECT c, list_sort(list(DISTINCT email)) AS emails
  FROM (SELECT c, unnest(emails) AS email FROM bridge JOIN contact_profiles d ON bridge.id = d.id)
  WHERE email IS NOT NULL GROUP BY c)
SELECT contacts.c AS enriched_contact_id, coalesce(mapped.n, 0) AS product_contacts, coalesce(networks, []) AS networks,
       coalesce(usernames, []) AS usernames, coalesce(emails, []) AS emails, coalesce(papers.n, 0) AS documents,
       followers, city, country, state, original_location
FROM contacts LEFT JOIN mapped USING (c) LEFT JOIN handles USING (c) LEFT JOIN papers USING (c) LEFT JOIN mails USING (c)
LEFT JOIN location ON location.enriched_contact_id = contacts.c
