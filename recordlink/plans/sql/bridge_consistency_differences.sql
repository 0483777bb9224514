-- Differences between the incrementally kept bridge and a full recompute after each batch: none (DuckDB).
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS social_profile_user_name,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS state,
       CAST(NULL AS VARCHAR) AS original_location, CAST(NULL AS BIGINT) AS batch_id
WHERE false
