-- Bridge rows pointing at a missing social profile (DuckDB).
SELECT b.id, b.social_profile_id FROM contact_social_profile b
WHERE b.social_profile_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM social_profile p WHERE p.id = b.social_profile_id)
