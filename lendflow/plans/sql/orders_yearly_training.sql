-- Yearly incremental training on applications derived from orders: 5 gradient steps per year.
-- Every category value appears in year 0 (uniform draws), so the vector has 3 + 5 + 1 + 4 = 13 slots.
WITH RECURSIVE apps AS (
WITH b AS (
  SELECT o_orderkey, CAST(year(o_orderdate) - 1995 AS INTEGER) AS batch_id,
         md5('id:' || CAST(o_orderkey AS VARCHAR)) AS application_id,
         12000 + CAST('0x' || substr(md5('income:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 60001 AS inc,
         ['RENT', 'OWN', 'MORTGAGE', 'OTHER'][CAST('0x' || substr(md5('home:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 4 + 1] AS person_home_ownership,
         1000 + CAST('0x' || substr(md5('amount:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 34001 AS amt,
         ['PERSONAL', 'EDUCATION', 'MEDICAL', 'VENTURE', 'HOMEIMPROVEMENT', 'DEBTCONSOLIDATION'][CAST('0x' || substr(md5('intent:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 6 + 1] AS loan_intent,
         CAST(100 + (CAST('0x' || substr(md5('rate:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 200 + 1) // 2 AS DOUBLE) / 10 AS loan_int_rate,
         ['Yes', 'No'][CAST('0x' || substr(md5('prior:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 2 + 1] AS previous_loan_defaults_on_file,
         CAST('0x' || substr(md5('noise:' || CAST(o_orderkey AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS noise
  FROM orders
), r AS (
  SELECT *, CAST((200 * amt + inc) // (2 * inc) AS DOUBLE) / 100 AS loan_percent_income FROM b
), s AS (
  SELECT *, CAST((CASE WHEN previous_loan_defaults_on_file = 'Yes' THEN 50 ELSE 0 END)
    + (CASE WHEN loan_percent_income > 0.4 THEN 25 ELSE 0 END) + (CASE WHEN loan_int_rate > 15 THEN 15 ELSE 0 END)
    + (CASE WHEN inc < 30000 THEN 20 ELSE 0 END) + (CASE WHEN person_home_ownership = 'RENT' THEN 10 ELSE 0 END)
    + (CASE WHEN loan_intent IN ('PERSONAL', 'MEDICAL') THEN 5 ELSE 0 END) AS INTEGER) AS score
  FROM r
)
SELECT o_orderkey, batch_id, application_id, CAST(inc AS INTEGER) AS person_income, person_home_ownership,
       CAST(amt AS INTEGER) AS loan_amnt, loan_intent, loan_int_rate, loan_percent_income, previous_loan_defaults_on_file,
       score, CAST(CASE WHEN score > 60 OR noise < 15 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM s
), b0 AS (SELECT * FROM apps WHERE batch_id = 0),
vh AS (SELECT person_home_ownership AS v, row_number() OVER (ORDER BY count(*) DESC, person_home_ownership) - 1 AS idx FROM b0 GROUP BY 1),
vi AS (SELECT loan_intent AS v, row_number() OVER (ORDER BY count(*) DESC, loan_intent) - 1 AS idx FROM b0 GROUP BY 1),
vp AS (SELECT previous_loan_defaults_on_file AS v, row_number() OVER (ORDER BY count(*) DESC, previous_loan_defaults_on_file) - 1 AS idx FROM b0 GROUP BY 1),
m AS (SELECT avg(person_income) AS person_income_mean, stddev_samp(person_income) AS person_income_std, avg(loan_amnt) AS loan_amnt_mean, stddev_samp(loan_amnt) AS loan_amnt_std, avg(loan_int_rate) AS loan_int_rate_mean, stddev_samp(loan_int_rate) AS loan_int_rate_std, avg(loan_percent_income) AS loan_percent_income_mean, stddev_samp(loan_percent_income) AS loan_percent_income_std FROM b0),
e AS (
  SELECT a.batch_id, CAST(a.label AS DOUBLE) AS y,
         CASE WHEN h.idx = 0 THEN 1.0 ELSE 0.0 END AS x0, CASE WHEN h.idx = 1 THEN 1.0 ELSE 0.0 END AS x1, CASE WHEN h.idx = 2 THEN 1.0 ELSE 0.0 END AS x2, CASE WHEN i.idx = 0 THEN 1.0 ELSE 0.0 END AS x3, CASE WHEN i.idx = 1 THEN 1.0 ELSE 0.0 END AS x4, CASE WHEN i.idx = 2 THEN 1.0 ELSE 0.0 END AS x5, CASE WHEN i.idx = 3 THEN 1.0 ELSE 0.0 END AS x6, CASE WHEN i.idx = 4 THEN 1.0 ELSE 0.0 END AS x7, CASE WHEN p.idx = 0 THEN 1.0 ELSE 0.0 END AS x8, (a.person_income - m.person_income_mean) / m.person_income_std AS x9, (a.loan_amnt - m.loan_amnt_mean) / m.loan_amnt_std AS x10, (a.loan_int_rate - m.loan_int_rate_mean) / m.loan_int_rate_std AS x11, (a.loan_percent_income - m.loan_percent_income_mean) / m.loan_percent_income_std AS x12
  FROM apps a
  JOIN vh h ON a.person_home_ownership = h.v
  JOIN vi i ON a.loan_intent = i.v
  JOIN vp p ON a.previous_loan_defaults_on_file = p.v
  CROSS JOIN m
),
nb AS (SELECT max(batch_id) + 1 AS n FROM e),
steps AS (
  SELECT 0 AS k, 0.0::DOUBLE AS w0, 0.0::DOUBLE AS w1, 0.0::DOUBLE AS w2, 0.0::DOUBLE AS w3, 0.0::DOUBLE AS w4, 0.0::DOUBLE AS w5, 0.0::DOUBLE AS w6, 0.0::DOUBLE AS w7, 0.0::DOUBLE AS w8, 0.0::DOUBLE AS w9, 0.0::DOUBLE AS w10, 0.0::DOUBLE AS w11, 0.0::DOUBLE AS w12, 0.0::DOUBLE AS b
  UNION ALL
  SELECT s.k + 1,
         s.w0 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x0) + 0.0001 * s.w0), s.w1 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x1) + 0.0001 * s.w1), s.w2 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x2) + 0.0001 * s.w2), s.w3 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x3) + 0.0001 * s.w3), s.w4 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x4) + 0.0001 * s.w4), s.w5 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x5) + 0.0001 * s.w5), s.w6 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x6) + 0.0001 * s.w6), s.w7 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x7) + 0.0001 * s.w7), s.w8 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x8) + 0.0001 * s.w8), s.w9 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x9) + 0.0001 * s.w9), s.w10 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x10) + 0.0001 * s.w10), s.w11 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x11) + 0.0001 * s.w11), s.w12 - (avg((1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y) * e.x12) + 0.0001 * s.w12),
         s.b - avg(1.0 / (1.0 + exp(-(s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12))) - e.y)
  FROM steps s JOIN e ON e.batch_id = s.k // 5
  WHERE s.k < (SELECT n FROM nb) * 5
  GROUP BY s.k, s.w0, s.w1, s.w2, s.w3, s.w4, s.w5, s.w6, s.w7, s.w8, s.w9, s.w10, s.w11, s.w12, s.b
),
after AS (SELECT k // 5 - 1 AS batch_id, * FROM steps WHERE k > 0 AND k % 5 = 0)
SELECT CAST(e.batch_id AS BIGINT) AS batch_id, CAST(e.batch_id + 1 AS BIGINT) AS model_id, CAST(count(*) AS BIGINT) AS n_rows,
       avg(CASE WHEN (CASE WHEN s.b + s.w0 * e.x0 + s.w1 * e.x1 + s.w2 * e.x2 + s.w3 * e.x3 + s.w4 * e.x4 + s.w5 * e.x5 + s.w6 * e.x6 + s.w7 * e.x7 + s.w8 * e.x8 + s.w9 * e.x9 + s.w10 * e.x10 + s.w11 * e.x11 + s.w12 * e.x12 > 0 THEN 1.0 ELSE 0.0 END) = e.y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM e JOIN after s ON s.batch_id = e.batch_id
GROUP BY e.batch_id
