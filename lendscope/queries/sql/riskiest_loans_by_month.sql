WITH $scored,
highest AS (
    SELECT strftime(start_date, '%Y-%m') AS start_month, loan_id, max(risk_score) AS risk_score
    FROM scored WHERE loan_id IS NOT NULL AND start_date IS NOT NULL AND risk_score IS NOT NULL
    GROUP BY start_month, loan_id
)
SELECT start_month,
    (row_number() OVER (PARTITION BY start_month ORDER BY risk_score DESC, loan_id))::INTEGER AS list_position,
    loan_id, risk_score
FROM highest QUALIFY list_position <= 20
