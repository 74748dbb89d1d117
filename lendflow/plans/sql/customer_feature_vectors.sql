-- Market segment one-hot and scaled account balance per customer.
WITH f AS (SELECT * FROM customer WHERE c_mktsegment IS NOT NULL AND isfinite(c_acctbal)),
v AS (
  SELECT c_mktsegment AS value, row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1 AS idx
  FROM f GROUP BY c_mktsegment
),
k AS (SELECT count(*) AS k FROM v),
m AS (SELECT avg(c_acctbal) AS mean, stddev_samp(c_acctbal) AS std FROM f)
SELECT f.c_custkey, CAST(v.idx AS INTEGER) AS segment_idx,
       list_append(
         list_transform(range(0, k.k - 1), lambda i: CASE WHEN v.idx = i THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         CASE WHEN m.std IS NULL OR m.std = 0 THEN 0.0::DOUBLE ELSE (f.c_acctbal - m.mean) / m.std END
       ) AS features
FROM f JOIN v ON f.c_mktsegment = v.value CROSS JOIN k CROSS JOIN m
