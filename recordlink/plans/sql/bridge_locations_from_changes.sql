-- Bridge locations set from the winners of the document state folded from the change feed (DuckDB).
WITH ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1),
last AS (SELECT doc_id, op AS last_op, cluster_time AS last_change FROM ev
          QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
u AS (SELECT doc_id, CASE WHEN op <> 'delete' THEN userName END AS userName FROM ev
       WHERE op IN ('insert', 'replace', 'delete') OR (op = 'update' AND userName IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
l AS (SELECT doc_id, CASE WHEN op <> 'delete' THEN location END AS location FROM ev
       WHERE op IN ('insert', 'replace', 'delete') OR (op = 'update' AND location IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
n AS (SELECT doc_id, count(*) AS events FROM ev GROUP BY doc_id),
state AS (
  SELECT last.doc_id, last.last_op <> 'delete' AS present, u.doc_id IS NOT NULL AS user_set, u.userName,
         l.doc_id IS NOT NULL AS loc_set, l.location, last.last_change, n.events
  FROM last JOIN n USING (doc_id) LEFT JOIN u USING (doc_id) LEFT JOIN l USING (doc_id)),
present AS (SELECT doc_id, userName, location, last_change FROM state WHERE present AND userName IS NOT NULL),
d AS (
  SELECT doc_id, userName, last_change, CASE WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN json_extract(location, '$[*]') END AS items
  FROM present),
e AS (SELECT *, unnest(generate_series(0, len(items) - 1)) AS pos FROM d WHERE items IS NOT NULL),
el AS (
  SELECT doc_id, userName, last_change, CAST(pos AS INTEGER) AS pos,
         json_extract_string(items[pos + 1], '$.city') AS city,
         json_extract_string(items[pos + 1], '$.country') AS country,
         json_extract_string(items[pos + 1], '$.state') AS state,
         json_extract_string(items[pos + 1], '$.default') AS original_location
  FROM e),
w AS (SELECT userName, city, country, state, original_location FROM el
      QUALIFY row_number() OVER (PARTITION BY userName ORDER BY pos, last_change DESC, doc_id,
                                 city, country, state, original_location) = 1)
SELECT b.id, b.social_profile_user_name,
       CASE WHEN w.userName IS NOT NULL THEN w.city ELSE b.city END AS city,
       CASE WHEN w.userName IS NOT NULL THEN w.country ELSE b.country END AS country,
       CASE WHEN w.userName IS NOT NULL THEN w.state ELSE b.state END AS state,
       CASE WHEN w.userName IS NOT NULL THEN w.original_location ELSE b.original_location END AS original_location
FROM contact_social_profile b LEFT JOIN w ON b.social_profile_user_name = w.userName
