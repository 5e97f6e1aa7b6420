months AS (
    SELECT strftime(start_date, '%Y-%m') AS start_month, count(*) AS n_loans,
        coalesce(fsum(loan_amount), 0) AS total_amount,
        avg(risk_score) AS avg_risk_score, avg(loan_duration_days) AS avg_duration_days
    FROM scored WHERE start_date IS NOT NULL GROUP BY start_month
)
