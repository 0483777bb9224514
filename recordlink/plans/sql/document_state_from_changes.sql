-- Current state of every present document folded from the change feed alone (DuckDB).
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
  FROM last JOIN n USING (doc_id) LEFT JOIN u USING (doc_id) LEFT JOIN l USING (doc_id))
SELECT doc_id, userName, location, last_change, CAST(events AS BIGINT) AS events FROM state WHERE present
