-- Scorecard points and rules fired per archived application.
SELECT application_id,
       CAST((CASE WHEN previous_loan_defaults_on_file = 'Yes' THEN 50 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) AND loan_percent_income > 0.4 THEN 25 ELSE 0 END) + (CASE WHEN NOT (NOT isfinite(loan_int_rate) AND NOT isinf(loan_int_rate)) AND loan_int_rate > 15 THEN 15 ELSE 0 END) + (CASE WHEN person_income < 30000 THEN 20 ELSE 0 END) + (CASE WHEN person_home_ownership = 'RENT' THEN 10 ELSE 0 END) + (CASE WHEN loan_intent IN ('PERSONAL', 'MEDICAL') THEN 5 ELSE 0 END) AS INTEGER) AS score,
       CAST((CASE WHEN previous_loan_defaults_on_file = 'Yes' THEN 1 ELSE 0 END)
          + (CASE WHEN NOT (NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) AND loan_percent_income > 0.4 THEN 1 ELSE 0 END)
          + (CASE WHEN NOT (NOT isfinite(loan_int_rate) AND NOT isinf(loan_int_rate)) AND loan_int_rate > 15 THEN 1 ELSE 0 END)
          + (CASE WHEN person_income < 30000 THEN 1 ELSE 0 END)
          + (CASE WHEN person_home_ownership = 'RENT' THEN 1 ELSE 0 END)
          + (CASE WHEN loan_intent IN ('PERSONAL', 'MEDICAL') THEN 1 ELSE 0 END) AS INTEGER) AS rules_fired
FROM loan_applications
