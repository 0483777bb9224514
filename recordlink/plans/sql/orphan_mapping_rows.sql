-- Mapping rows that reach no bridge row (DuckDB).
SELECT m.id, m.enriched_contact_id,
       CASE WHEN m.enriched_contact_id IS NULL THEN 'null_key' ELSE 'no_bridge' END AS reason
FROM contact_mapping m
WHERE m.enriched_contact_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM contact_social_profile b WHERE b.enriched_contact_id = m.enriched_contact_id)
