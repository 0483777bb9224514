-- Bridge-document pairs equal ignoring case but not exactly (DuckDB).
SELECT b.id, b.social_profile_user_name, d._id AS doc_id, d.userName
FROM contact_social_profile b JOIN contact_profiles d
  ON lower(replace(regexp_replace(b.social_profile_user_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
WHERE b.social_profile_user_name <> d.userName
