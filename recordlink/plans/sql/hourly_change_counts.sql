-- Distinct change events per UTC hour of event time and operation (DuckDB).
WITH ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1)
SELECT make_timestamptz(epoch_us(cluster_time) // 3600000000 * 3600000000) AS window_start, op,
       CAST(count(*) AS BIGINT) AS events
FROM ev GROUP BY 1, 2
