-- Bridge names with no exact document match, and whether case would match (DuckDB).
SELECT b.id, b.social_profile_user_name,
       EXISTS (SELECT 1 FROM contact_profiles d WHERE lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(b.social_profile_user_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))) AS case_insensitive_match
FROM contact_social_profile b
WHERE b.social_profile_user_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contact_profiles d WHERE d.userName = b.social_profile_user_name)
