-- Contact pairs mapped more than once (DuckDB).
SELECT contact_id, enriched_contact_id, CAST(count(*) AS BIGINT) AS rows, min(id) AS min_id, max(id) AS max_id
FROM contact_mapping GROUP BY contact_id, enriched_contact_id HAVING count(*) >= 2
