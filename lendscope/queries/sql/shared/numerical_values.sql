unnest(['loan_amount', 'interest_rate', 'credit_score', 'debt_to_income_ratio']) AS column_name,
unnest([loan_amount, interest_rate, credit_score, debt_to_income_ratio]) AS x
