-- One message per identical key and value per partition, the lowest offset.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key, value ORDER BY "offset") AS rn,
         count(*) OVER (PARTITION BY topic, partition, key, value) AS copies
  FROM app_messages
)
SELECT key, value, topic, partition, "offset", timestamp, timestampType, CAST(copies AS BIGINT) AS copies FROM r WHERE rn = 1
