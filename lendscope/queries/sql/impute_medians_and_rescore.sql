WITH $book,
filled AS (
    SELECT loan_id, loan_purpose, start_date, end_date,
        list_count([credit_score, debt_to_income_ratio, payment_history_score, loan_amount]) AS n_known,
        coalesce(
            COLUMNS('_score|_ratio|_amount'),
            median(COLUMNS('_score|_ratio|_amount')) OVER (PARTITION BY loan_purpose),
            median(COLUMNS('_score|_ratio|_amount')) OVER ()
        )
    FROM book
)
SELECT loan_id, loan_purpose, credit_score, debt_to_income_ratio, payment_history_score, loan_amount,
    (list_count([credit_score, debt_to_income_ratio, payment_history_score, loan_amount]) - n_known)::INTEGER
        AS n_filled,
    risk_score, risk_category
FROM (SELECT *, $score_columns FROM filled WHERE n_known < 4)
