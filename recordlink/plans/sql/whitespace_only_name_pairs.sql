-- Bridge-document pairs that match only after trimming white space and case (DuckDB).
SELECT b.id, b.social_profile_user_name, d._id AS doc_id, d.userName
FROM contact_social_profile b JOIN contact_profiles d
  ON lower(replace(regexp_replace(regexp_replace(b.social_profile_user_name, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(regexp_replace(d.userName, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
WHERE lower(replace(regexp_replace(b.social_profile_user_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) <> lower(replace(regexp_replace(d.userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
