-- Numeric values outside the sender's ranges, per column.
SELECT 'person_income' AS column_name, CAST(count(person_income) AS BIGINT) AS non_null, CAST(coalesce(sum(CASE WHEN (NOT isfinite(CAST(person_income AS DOUBLE)) AND NOT isinf(CAST(person_income AS DOUBLE))) THEN 1 ELSE 0 END), 0) AS BIGINT) AS nan, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(person_income AS DOUBLE)) AND NOT isinf(CAST(person_income AS DOUBLE))) AND person_income < 12000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS below, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(person_income AS DOUBLE)) AND NOT isinf(CAST(person_income AS DOUBLE))) AND person_income > 72000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS above, min(CASE WHEN NOT (NOT isfinite(CAST(person_income AS DOUBLE)) AND NOT isinf(CAST(person_income AS DOUBLE))) THEN CAST(person_income AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (NOT isfinite(CAST(person_income AS DOUBLE)) AND NOT isinf(CAST(person_income AS DOUBLE))) THEN CAST(person_income AS DOUBLE) END) AS max_value FROM loan_applications
UNION ALL
SELECT 'loan_amnt' AS column_name, CAST(count(loan_amnt) AS BIGINT) AS non_null, CAST(coalesce(sum(CASE WHEN (NOT isfinite(CAST(loan_amnt AS DOUBLE)) AND NOT isinf(CAST(loan_amnt AS DOUBLE))) THEN 1 ELSE 0 END), 0) AS BIGINT) AS nan, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_amnt AS DOUBLE)) AND NOT isinf(CAST(loan_amnt AS DOUBLE))) AND loan_amnt < 1000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS below, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_amnt AS DOUBLE)) AND NOT isinf(CAST(loan_amnt AS DOUBLE))) AND loan_amnt > 35000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS above, min(CASE WHEN NOT (NOT isfinite(CAST(loan_amnt AS DOUBLE)) AND NOT isinf(CAST(loan_amnt AS DOUBLE))) THEN CAST(loan_amnt AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (NOT isfinite(CAST(loan_amnt AS DOUBLE)) AND NOT isinf(CAST(loan_amnt AS DOUBLE))) THEN CAST(loan_amnt AS DOUBLE) END) AS max_value FROM loan_applications
UNION ALL
SELECT 'loan_int_rate' AS column_name, CAST(count(loan_int_rate) AS BIGINT) AS non_null, CAST(coalesce(sum(CASE WHEN (NOT isfinite(CAST(loan_int_rate AS DOUBLE)) AND NOT isinf(CAST(loan_int_rate AS DOUBLE))) THEN 1 ELSE 0 END), 0) AS BIGINT) AS nan, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_int_rate AS DOUBLE)) AND NOT isinf(CAST(loan_int_rate AS DOUBLE))) AND loan_int_rate < 10.0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS below, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_int_rate AS DOUBLE)) AND NOT isinf(CAST(loan_int_rate AS DOUBLE))) AND loan_int_rate > 20.0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS above, min(CASE WHEN NOT (NOT isfinite(CAST(loan_int_rate AS DOUBLE)) AND NOT isinf(CAST(loan_int_rate AS DOUBLE))) THEN CAST(loan_int_rate AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (NOT isfinite(CAST(loan_int_rate AS DOUBLE)) AND NOT isinf(CAST(loan_int_rate AS DOUBLE))) THEN CAST(loan_int_rate AS DOUBLE) END) AS max_value FROM loan_applications
UNION ALL
SELECT 'loan_percent_income' AS column_name, CAST(count(loan_percent_income) AS BIGINT) AS non_null, CAST(coalesce(sum(CASE WHEN (NOT isfinite(CAST(loan_percent_income AS DOUBLE)) AND NOT isinf(CAST(loan_percent_income AS DOUBLE))) THEN 1 ELSE 0 END), 0) AS BIGINT) AS nan, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_percent_income AS DOUBLE)) AND NOT isinf(CAST(loan_percent_income AS DOUBLE))) AND loan_percent_income < 0.01 THEN 1 ELSE 0 END), 0) AS BIGINT) AS below, CAST(coalesce(sum(CASE WHEN NOT (NOT isfinite(CAST(loan_percent_income AS DOUBLE)) AND NOT isinf(CAST(loan_percent_income AS DOUBLE))) AND loan_percent_income > 2.92 THEN 1 ELSE 0 END), 0) AS BIGINT) AS above, min(CASE WHEN NOT (NOT isfinite(CAST(loan_percent_income AS DOUBLE)) AND NOT isinf(CAST(loan_percent_income AS DOUBLE))) THEN CAST(loan_percent_income AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (NOT isfinite(CAST(loan_percent_income AS DOUBLE)) AND NOT isinf(CAST(loan_percent_income AS DOUBLE))) THEN CAST(loan_percent_income AS DOUBLE) END) AS max_value FROM loan_applications
