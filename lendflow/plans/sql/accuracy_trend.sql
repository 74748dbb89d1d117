-- Trailing means over each run's last five recorded batches.
WITH h AS (
  SELECT query_id, batch_id, arg_max(accuracy, written_at) AS accuracy,
         arg_max(n_rows, written_at) - arg_max(n_dropped, written_at) AS w
  FROM batch_metrics GROUP BY query_id, batch_id
)
SELECT query_id, batch_id, accuracy,
       avg(accuracy) OVER win AS trailing_mean,
       CASE WHEN sum(w) OVER win != 0 THEN sum(accuracy * w) OVER win / sum(w) OVER win END AS weighted_mean
FROM h WINDOW win AS (PARTITION BY query_id ORDER BY batch_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
