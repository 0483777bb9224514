-- Distinct non-delete change events joined to bridge rows by exact user name (DuckDB).
WITH ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1)
SELECT ev.resume_token, ev.doc_id, b.id AS bridge_id, b.enriched_contact_id
FROM ev JOIN contact_social_profile b ON b.social_profile_user_name = ev.userName
WHERE ev.op <> 'delete' AND ev.userName IS NOT NULL
