-- Distinct enriched contacts among the linked rows (DuckDB).
SELECT CAST(count(DISTINCT m.enriched_contact_id) AS BIGINT) AS approx_contacts
FROM contact_mapping m
JOIN contact_social_profile b ON m.enriched_contact_id = b.enriched_contact_id
JOIN social_profile p ON b.social_profile_id = p.id
JOIN contact_profiles d ON lower(replace(regexp_replace(p.username, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
WHERE d.location IS NOT NULL
