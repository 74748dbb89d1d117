-- Observed default rate by exact home-ownership and loan-intent values.
SELECT person_home_ownership, loan_intent, CAST(count(*) AS BIGINT) AS applications,
       CAST(sum(label) AS BIGINT) AS defaults, sum(label) / count(*) AS default_rate
FROM loan_applications WHERE label IN (0, 1)
GROUP BY person_home_ownership, loan_intent
