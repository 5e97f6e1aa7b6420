WITH $scored
SELECT
    concat_ws(',',
        if(grouping(risk_category) = 0, 'risk_category', NULL),
        if(grouping(loan_purpose) = 0, 'loan_purpose', NULL),
        if(grouping(payment_frequency) = 0, 'payment_frequency', NULL),
        if(grouping(start_year) = 0, 'start_year', NULL)
    ) AS grouped_by,
    risk_category, loan_purpose, payment_frequency, start_year,
    count(*) AS n_loans, count(DISTINCT customer_id) AS n_customers, coalesce(fsum(loan_amount), 0) AS total_amount,
    avg(risk_score) AS avg_risk_score, avg(loan_duration_days) AS avg_duration_days
FROM (SELECT *, year(start_date)::INTEGER AS start_year FROM scored)
GROUP BY CUBE (risk_category, loan_purpose, payment_frequency, start_year)
HAVING n_loans > 0
