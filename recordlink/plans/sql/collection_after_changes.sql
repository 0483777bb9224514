-- The collection snapshot with the later change events applied by _id (DuckDB).
WITH snap AS (
  SELECT _id, id, userName, location, updatedAt FROM contact_profiles
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, location ASC NULLS FIRST,
                                                      userName ASC NULLS FIRST, id ASC NULLS FIRST) = 1),
ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1),
applied AS (SELECT ev.* FROM ev LEFT JOIN snap ON ev.doc_id = snap._id
            WHERE snap._id IS NULL OR ev.cluster_time > snap.updatedAt),
last AS (SELECT doc_id, op AS last_op, cluster_time AS last_change FROM applied
          QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
u AS (SELECT doc_id, CASE WHEN op <> 'delete' THEN userName END AS userName FROM applied
       WHERE op IN ('insert', 'replace', 'delete') OR (op = 'update' AND userName IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
l AS (SELECT doc_id, CASE WHEN op <> 'delete' THEN location END AS location FROM applied
       WHERE op IN ('insert', 'replace', 'delete') OR (op = 'update' AND location IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY cluster_time DESC, resume_token DESC) = 1),
n AS (SELECT doc_id, count(*) AS events FROM applied GROUP BY doc_id),
state AS (
  SELECT last.doc_id, last.last_op <> 'delete' AS present, u.doc_id IS NOT NULL AS user_set, u.userName,
         l.doc_id IS NOT NULL AS loc_set, l.location, last.last_change, n.events
  FROM last JOIN n USING (doc_id) LEFT JOIN u USING (doc_id) LEFT JOIN l USING (doc_id))
SELECT coalesce(snap._id, state.doc_id) AS _id, snap.id,
       CASE WHEN state.doc_id IS NOT NULL AND state.user_set THEN state.userName ELSE snap.userName END AS userName,
       CASE WHEN state.doc_id IS NOT NULL AND state.loc_set THEN state.location ELSE snap.location END AS location,
       CASE WHEN state.doc_id IS NOT NULL THEN state.last_change ELSE snap.updatedAt END AS updatedAt
FROM snap FULL OUTER JOIN state ON snap._id = state.doc_id
WHERE state.doc_id IS NULL OR state.present
