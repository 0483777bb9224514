-- Deleted documents and the next other document created under the same user name (DuckDB).
WITH ev AS (
  SELECT * FROM profile_changes
  QUALIFY row_number() OVER (PARTITION BY resume_token ORDER BY received_at, cluster_time, op, doc_id,
                                                                userName NULLS FIRST, location NULLS FIRST) = 1),
docs AS (
  SELECT _id, id, userName FROM contact_profiles
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, location ASC NULLS FIRST,
                                                      userName ASC NULLS FIRST, id ASC NULLS FIRST) = 1),
known AS (
  SELECT *, last_value(userName IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY cluster_time, resume_token
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ev),
named AS (
  SELECT k.*, d.id AS bridge_id,
         CASE WHEN op = 'delete' THEN coalesce(earlier, d.userName) ELSE k.userName END AS name
  FROM known k LEFT JOIN docs d ON k.doc_id = d._id),
keyed AS (
  SELECT *, lower(replace(regexp_replace(name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS name_key FROM named)
SELECT d.resume_token AS delete_token, d.doc_id AS old_doc_id, d.cluster_time AS deleted_at,
       i.doc_id AS new_doc_id, i.cluster_time AS created_at, d.bridge_id
FROM keyed d JOIN keyed i ON d.name_key = i.name_key AND d.doc_id <> i.doc_id
WHERE d.op = 'delete' AND i.op = 'insert' AND (d.cluster_time, d.resume_token) < (i.cluster_time, i.resume_token)
QUALIFY row_number() OVER (PARTITION BY d.resume_token ORDER BY i.cluster_time, i.resume_token) = 1
