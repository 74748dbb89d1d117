-- Records whose stated ratio cannot be a two-decimal rounding of amount / income.
SELECT application_id, person_income, loan_amnt, loan_percent_income,
       sign(loan_amnt) * sign(person_income)
         * floor((200 * abs(CAST(loan_amnt AS BIGINT)) + abs(CAST(person_income AS BIGINT))) / (2 * abs(CAST(person_income AS BIGINT)))) / 100.0 AS expected
FROM loan_applications
WHERE person_income IS NOT NULL AND person_income != 0 AND loan_amnt IS NOT NULL AND loan_percent_income IS NOT NULL
  AND ((NOT isfinite(loan_percent_income) AND NOT isinf(loan_percent_income)) OR abs(loan_percent_income - loan_amnt / person_income) > 0.005 + 1e-9)
