-- Status of every snapshot write.
SELECT query_id, batch_id, model_id, written_at,
  CASE WHEN NOT coalesce(complete, false) THEN 'incomplete'
       WHEN weights IS NULL THEN 'no_weights'
       WHEN len(weights) != coalesce(list_sum([greatest(len(coalesce(c.labels, [])) - 1, 0) FOR c IN coalesce(categories, [])]), 0) + len(coalesce(numerics, [])) THEN 'bad_width'
       WHEN max(written_at) OVER (PARTITION BY query_id, batch_id) > written_at THEN 'superseded'
       ELSE 'ok' END AS status
FROM model_snapshots
