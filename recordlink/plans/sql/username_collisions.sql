-- Case-insensitive document names held by two or more distinct ids (DuckDB).
SELECT lower(replace(regexp_replace(userName, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS name_key, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(DISTINCT _id) AS BIGINT) AS distinct_docs, CAST(count(DISTINCT userName) AS BIGINT) AS spellings
FROM contact_profiles WHERE userName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT _id) >= 2
