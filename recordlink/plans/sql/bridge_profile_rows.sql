-- Mapping rows joined to bridge rows and social profiles (DuckDB).
SELECT m.id AS becm_id, b.id AS ecsp_id, p.id AS sp_id, p.username AS sp_username, p.network AS sp_network
FROM contact_mapping m
JOIN contact_social_profile b ON m.enriched_contact_id = b.enriched_contact_id
JOIN social_profile p ON b.social_profile_id = p.id
