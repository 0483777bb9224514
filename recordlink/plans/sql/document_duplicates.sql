-- Document ids stored more than once with versions and exact copies (DuckDB).
WITH r AS (SELECT _id, count(*) AS rows, count(DISTINCT updatedAt) AS versions FROM contact_profiles GROUP BY _id),
f AS (SELECT _id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM contact_profiles) GROUP BY _id)
SELECT r._id, CAST(r.rows AS BIGINT) AS rows, CAST(r.versions AS BIGINT) AS versions,
       CAST(r.rows - f.distinct_rows AS BIGINT) AS exact_copies
FROM r JOIN f ON r._id = f._id WHERE r.rows >= 2
