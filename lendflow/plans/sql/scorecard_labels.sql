-- The sender's labelling rule applied to archived applications.
WITH s AS (
  SELECT application_id, label, CAST((CASE WHEN previous_loan_defaults_on_file = 'Yes' THEN 50 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) AND loan_percent_income > 0.4 THEN 25 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_int_rate) AND NOT isinf(loan_int_rate)) AND loan_int_rate > 15 THEN 15 ELSE 0 END) + (CASE WHEN person_income < 30000 THEN 20 ELSE 0 END) + (CASE WHEN person_home_ownership = 'RENT' THEN 10 ELSE 0 END) + (CASE WHEN loan_intent IN ('PERSONAL', 'MEDICAL') THEN 5 ELSE 0 END) AS INTEGER) AS score,
         CAST('0x' || substr(md5('noise:' || application_id), 1, 8) AS BIGINT) % 100 AS noise
  FROM loan_applications
)
SELECT application_id, score,
       CAST(CASE WHEN score > 60 THEN 1 WHEN noise < 15 THEN 1 ELSE 0 END AS INTEGER) AS new_label,
       label,
       label = CAST(CASE WHEN score > 60 THEN 1 WHEN noise < 15 THEN 1 ELSE 0 END AS INTEGER) AS agrees
FROM s
