-- How often each scorecard rule fires and the default rate with and without it.
WITH s AS (
  SELECT label,
         coalesce(previous_loan_defaults_on_file = 'Yes', false) AS r1,
         coalesce(NOT (NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) AND loan_percent_income > 0.4, false) AS r2,
         coalesce(NOT (NOT isfinite(loan_int_rate) AND NOT isinf(loan_int_rate)) AND loan_int_rate > 15, false) AS r3,
         coalesce(person_income < 30000, false) AS r4,
         coalesce(person_home_ownership = 'RENT', false) AS r5,
         coalesce(loan_intent IN ('PERSONAL', 'MEDICAL'), false) AS r6
  FROM loan_applications WHERE label IN (0, 1)
), u AS (
  SELECT 'prior_default' AS rule, 50 AS points, r1 AS f, label FROM s
  UNION ALL SELECT 'high_ratio', 25, r2, label FROM s
  UNION ALL SELECT 'high_rate', 15, r3, label FROM s
  UNION ALL SELECT 'low_income', 20, r4, label FROM s
  UNION ALL SELECT 'renter', 10, r5, label FROM s
  UNION ALL SELECT 'personal_or_medical', 5, r6, label FROM s
)
SELECT rule, CAST(points AS INTEGER) AS points, CAST(sum(CASE WHEN f THEN 1 ELSE 0 END) AS BIGINT) AS fired,
       sum(CASE WHEN f THEN 1 ELSE 0 END) / count(*) AS fired_share,
       avg(CASE WHEN f THEN label END) AS default_rate_fired,
       avg(CASE WHEN NOT f THEN label END) AS default_rate_not_fired
FROM u GROUP BY rule, points
