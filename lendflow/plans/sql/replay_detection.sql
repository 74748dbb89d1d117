-- Batches written more than once, and whether the rewrites changed the results.
SELECT query_id, batch_id, CAST(count(*) AS BIGINT) AS writes, min(written_at) AS first_written_at,
       max(written_at) AS last_written_at,
       count(DISTINCT (model_id, accuracy, n_rows, n_dropped)) > 1 AS changed
FROM batch_metrics GROUP BY query_id, batch_id HAVING count(*) >= 2
