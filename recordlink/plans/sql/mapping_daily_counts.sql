-- New mappings per UTC day with a running total (DuckDB).
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS new_rows
           FROM contact_mapping WHERE created_at IS NOT NULL GROUP BY 1)
SELECT day, CAST(new_rows AS BIGINT) AS new_rows, CAST(sum(new_rows) OVER (ORDER BY day) AS BIGINT) AS total_rows FROM d
