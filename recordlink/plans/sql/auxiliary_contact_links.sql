-- The product's profiles linked to bridge rows through social profiles (DuckDB).
SELECT a.id AS aux_id, p.id AS social_profile_id, p.network, b.id AS bridge_id, b.enriched_contact_id
FROM auxiliary_profile a JOIN social_profile p ON a.social_profile_id = p.id
JOIN contact_social_profile b ON p.id = b.social_profile_id
