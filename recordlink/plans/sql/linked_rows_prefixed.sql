-- The linked rows with prefixed key columns (DuckDB).
SELECT m.id AS becm_id, b.id AS ecsp_id, p.id AS sp_id, d._id AS mongo__id, d.userName AS mongo_userName,
       coalesce(substr(d.location, 1, 1) = '[', false) AS mongo_location_is_array
FROM contact_mapping m
JOIN contact_social_profile b ON m.enriched_contact_id = b.enriched_contact_id
JOIN social_profile p ON b.social_profile_id = p.id
JOIN contact_profiles d ON lower(replace(regexp_replace(p.username, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
WHERE d.location IS NOT NULL
