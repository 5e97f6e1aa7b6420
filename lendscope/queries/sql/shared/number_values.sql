-- The added row of nulls gives an empty book its five groups.
SELECT
    unnest(['loan_amount', 'interest_rate', 'credit_score', 'debt_to_income_ratio', 'payment_history_score'])
        AS column_name,
    unnest([loan_amount, interest_rate, credit_score, debt_to_income_ratio, payment_history_score]) AS x
FROM (FROM book UNION ALL BY NAME SELECT NULL::DOUBLE AS loan_amount)
