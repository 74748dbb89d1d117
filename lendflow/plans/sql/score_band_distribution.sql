-- Applications and default rate per scorecard value, with cumulative share.
WITH s AS (
  SELECT CAST((CASE WHEN previous_loan_defaults_on_file = 'Yes' THEN 50 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) AND loan_percent_income > 0.4 THEN 25 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_int_rate) AND NOT isinf(loan_int_rate)) AND loan_int_rate > 15 THEN 15 ELSE 0 END) + (CASE WHEN person_income < 30000 THEN 20 ELSE 0 END) + (CASE WHEN person_home_ownership = 'RENT' THEN 10 ELSE 0 END) + (CASE WHEN loan_intent IN ('PERSONAL', 'MEDICAL') THEN 5 ELSE 0 END) AS INTEGER) AS score, label FROM loan_applications WHERE label IN (0, 1)
), g AS (
  SELECT score, count(*) AS applications, sum(label) AS defaults FROM s GROUP BY score
)
SELECT score, CAST(applications AS BIGINT) AS applications, CAST(defaults AS BIGINT) AS defaults,
       defaults / applications AS default_rate,
       sum(applications) OVER (ORDER BY score) / sum(applications) OVER () AS cumulative_share
FROM g
