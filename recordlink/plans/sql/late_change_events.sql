-- Change events first delivered more than an hour after they happened (DuckDB).
WITH ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1),
late AS (SELECT resume_token, doc_id, cluster_time, first_received_at,
                CAST(epoch_us(first_received_at) - epoch_us(cluster_time) AS BIGINT) AS delay_us FROM ev)
SELECT * FROM late WHERE delay_us > 3600000000
