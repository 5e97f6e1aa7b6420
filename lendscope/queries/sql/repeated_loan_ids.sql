WITH $book,
ids AS (
    SELECT loan_id, count(*) AS n_rows, count(DISTINCT book) AS n_versions,
        len(list(DISTINCT COLUMNS(* EXCLUDE (loan_id)))) AS "\0"
    FROM book WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING n_rows > 1
)
SELECT loan_id, n_rows, n_versions,
    concat_ws(',',
        if(customer_id > 1, 'customer_id', NULL),
        if(loan_amount > 1, 'loan_amount', NULL),
        if(interest_rate > 1, 'interest_rate', NULL),
        if(start_date > 1, 'start_date', NULL),
        if(end_date > 1, 'end_date', NULL),
        if(payment_frequency > 1, 'payment_frequency', NULL),
        if(loan_purpose > 1, 'loan_purpose', NULL),
        if(credit_score > 1, 'credit_score', NULL),
        if(debt_to_income_ratio > 1, 'debt_to_income_ratio', NULL),
        if(payment_history_score > 1, 'payment_history_score', NULL)
    ) AS conflicting_columns
FROM ids
