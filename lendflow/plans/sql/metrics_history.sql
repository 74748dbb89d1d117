-- Last metrics record per run and batch, with the number of writes.
SELECT query_id, batch_id, arg_max(model_id, written_at) AS model_id, arg_max(accuracy, written_at) AS accuracy,
       arg_max(n_rows, written_at) AS n_rows, arg_max(n_dropped, written_at) AS n_dropped,
       max(written_at) AS written_at, CAST(count(*) AS BIGINT) AS writes
FROM batch_metrics GROUP BY query_id, batch_id
