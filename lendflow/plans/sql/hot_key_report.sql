-- The ten keys with the most messages, their share and partitions.
WITH g AS (SELECT key, count(*) AS messages, count(DISTINCT partition) AS partitions FROM app_messages GROUP BY key),
t AS (SELECT sum(messages) AS total FROM g),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, key ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, key, CAST(messages AS BIGINT) AS messages, messages / total AS share,
       CAST(partitions AS BIGINT) AS partitions
FROM r, t WHERE rank <= 10
