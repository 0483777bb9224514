-- Each change event once, with its earliest arrival (DuckDB).
WITH ev AS (SELECT resume_token, op, doc_id, userName, location, cluster_time, received_at AS first_received_at
       FROM profile_changes
       QUALIFY row_number() OVER (PARTITION BY resume_token
                                  ORDER BY received_at, cluster_time, op, doc_id, userName NULLS FIRST,
                                           location NULLS FIRST) = 1)
SELECT resume_token, op, doc_id, userName, location, cluster_time, first_received_at FROM ev
