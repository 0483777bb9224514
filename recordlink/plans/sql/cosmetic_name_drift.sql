-- Bridge rows whose user name differs from the linked profile's handle only by case or
-- surrounding white space (DuckDB).
WITH pairs AS (
  SELECT b.id, b.social_profile_id, b.social_profile_user_name, p.username
  FROM contact_social_profile b JOIN social_profile p ON b.social_profile_id = p.id
  WHERE b.social_profile_user_name <> p.username)
SELECT id, social_profile_id, social_profile_user_name, username,
       CASE WHEN lower(replace(regexp_replace(social_profile_user_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(username, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) THEN 'case'
            WHEN regexp_replace(social_profile_user_name, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = regexp_replace(username, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') THEN 'space'
            ELSE 'case_and_space' END AS difference
FROM pairs
WHERE lower(replace(regexp_replace(regexp_replace(social_profile_user_name, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) = lower(replace(regexp_replace(regexp_replace(username, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
