-- String index of each categorical over the archive's fitting rows.
WITH f AS (SELECT * FROM loan_applications WHERE person_home_ownership IS NOT NULL AND loan_intent IS NOT NULL AND previous_loan_defaults_on_file IS NOT NULL AND isfinite(CAST(person_income AS DOUBLE)) AND isfinite(CAST(loan_amnt AS DOUBLE)) AND isfinite(loan_int_rate) AND isfinite(loan_percent_income) AND label IN (0, 1)),
p AS (
  SELECT 'person_home_ownership' AS column_name, person_home_ownership AS value FROM f
  UNION ALL SELECT 'loan_intent', loan_intent FROM f
  UNION ALL SELECT 'previous_loan_defaults_on_file', previous_loan_defaults_on_file FROM f
), c AS (SELECT column_name, value, count(*) AS rows FROM p GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx,
       CAST(rows AS BIGINT) AS rows
FROM c
