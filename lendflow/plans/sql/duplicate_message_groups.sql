-- Byte-identical messages delivered more than once.
SELECT key, value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT partition) AS BIGINT) AS partitions,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       CASE WHEN count(DISTINCT partition) = 1 THEN max("offset") - min("offset") END AS offset_span
FROM app_messages GROUP BY key, value HAVING count(*) >= 2
