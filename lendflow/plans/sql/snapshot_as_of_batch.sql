-- The snapshot a restart before each recorded batch would restore.
WITH k AS (SELECT DISTINCT query_id, batch_id FROM batch_metrics),
c AS (SELECT * FROM model_snapshots WHERE complete AND weights IS NOT NULL),
m AS (
  SELECT k.query_id, k.batch_id, c.batch_id AS rb, c.model_id AS rm,
         row_number() OVER (PARTITION BY k.query_id, k.batch_id ORDER BY c.batch_id DESC, c.written_at DESC) AS rn
  FROM k LEFT JOIN c ON c.query_id = k.query_id AND c.batch_id < k.batch_id
)
SELECT query_id, batch_id, rb AS restore_batch_id, rm AS restore_model_id FROM m WHERE rn = 1
