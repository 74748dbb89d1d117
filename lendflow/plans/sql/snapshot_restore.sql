-- Per run, its latest complete snapshot with weights.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY batch_id DESC, written_at DESC) AS rn
  FROM model_snapshots WHERE complete AND weights IS NOT NULL
)
SELECT query_id, batch_id, model_id, weights, intercept, categories, numerics, written_at FROM c WHERE rn = 1
