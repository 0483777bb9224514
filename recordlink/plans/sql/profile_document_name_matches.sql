-- Social profiles and documents with equal user names ignoring case (DuckDB).
SELECT p.id AS social_profile_id, p.username, d._id AS doc_id, d.userName
FROM social_profile p JOIN contact_profiles d ON lower(replace(regexp_replace(p.username, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
