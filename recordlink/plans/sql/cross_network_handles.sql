-- Case-insensitive handles found on two or more networks (DuckDB).
SELECT lower(replace(regexp_replace(username, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS name_key, list_sort(list(DISTINCT network) FILTER (WHERE network IS NOT NULL)) AS networks, CAST(count(*) AS BIGINT) AS profiles
FROM social_profile WHERE username IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT network) >= 2
