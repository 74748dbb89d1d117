-- First reason each archived row cannot be used for training.
WITH r AS (
  SELECT CASE
    WHEN person_home_ownership IS NULL OR loan_intent IS NULL OR previous_loan_defaults_on_file IS NULL THEN 'null_category'
    WHEN person_income IS NULL OR loan_amnt IS NULL OR loan_int_rate IS NULL OR loan_percent_income IS NULL THEN 'null_numeric'
    WHEN NOT (isfinite(CAST(person_income AS DOUBLE)) AND isfinite(CAST(loan_amnt AS DOUBLE)) AND isfinite(loan_int_rate) AND isfinite(loan_percent_income)) THEN 'bad_numeric'
    WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
    ELSE 'usable' END AS reason
  FROM loan_applications
)
SELECT reason, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY reason
