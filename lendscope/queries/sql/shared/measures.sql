measure_names AS (
    SELECT unnest(range(6)) AS measure_no,
        unnest([
            'loan_amount', 'interest_rate', 'credit_score', 'debt_to_income_ratio', 'risk_score', 'loan_duration_days'
        ]) AS measure
),
measures AS MATERIALIZED (
    SELECT row_no, unnest(range(6)) AS measure_no,
        unnest([loan_amount, interest_rate, credit_score, debt_to_income_ratio, risk_score, loan_duration_days]) AS x
    FROM (SELECT *, row_number() OVER () AS row_no FROM scored)
)
