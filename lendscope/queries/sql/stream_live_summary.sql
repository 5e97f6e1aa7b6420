WITH $final_book
SELECT risk_category, count(*) AS n_loans, coalesce(fsum(loan_amount), 0) AS total_amount,
    avg(loan_duration_days) AS avg_duration_days
FROM scored GROUP BY risk_category
