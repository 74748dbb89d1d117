-- Latest message per key and partition, tombstoned keys removed.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM app_messages WHERE key IS NOT NULL
)
SELECT topic, partition, key, value, "offset", timestamp FROM r WHERE rn = 1 AND value IS NOT NULL
