-- One deterministic synthetic application per order.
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
