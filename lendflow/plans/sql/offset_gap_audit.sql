-- Offset range, missing offsets, gaps and out-of-order create times per partition.
WITH l AS (
  SELECT topic, partition, "offset", timestamp,
         lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS p_off,
         lag(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS p_ts
  FROM app_messages
)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, CAST(count(*) AS BIGINT) AS messages,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN "offset" - p_off > 1 THEN 1 ELSE 0 END) AS BIGINT) AS gaps,
       CAST(sum(CASE WHEN timestamp < p_ts THEN 1 ELSE 0 END) AS BIGINT) AS out_of_order
FROM l GROUP BY topic, partition
