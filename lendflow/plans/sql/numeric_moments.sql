-- Mean and sample standard deviation of each numeric over the fitting rows.
WITH f AS (SELECT * FROM loan_applications WHERE person_home_ownership IS NOT NULL AND loan_intent IS NOT NULL AND previous_loan_defaults_on_file IS NOT NULL AND isfinite(CAST(person_income AS DOUBLE)) AND isfinite(CAST(loan_amnt AS DOUBLE)) AND isfinite(loan_int_rate) AND isfinite(loan_percent_income) AND label IN (0, 1))
SELECT 'person_income' AS column_name, count(*) AS n, avg(person_income) AS mean, stddev_samp(person_income) AS std FROM f
UNION ALL SELECT 'loan_amnt', count(*), avg(loan_amnt), stddev_samp(loan_amnt) FROM f
UNION ALL SELECT 'loan_int_rate', count(*), avg(loan_int_rate), stddev_samp(loan_int_rate) FROM f
UNION ALL SELECT 'loan_percent_income', count(*), avg(loan_percent_income), stddev_samp(loan_percent_income) FROM f
