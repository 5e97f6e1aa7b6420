WITH $scored
SELECT customer_id, count(*) AS n_rows, count(DISTINCT loan_id) AS n_loans,
    coalesce(fsum(loan_amount), 0) AS total_amount,
    coalesce(fsum(loan_amount) FILTER (risk_category = 'High Risk'), 0) AS high_risk_amount,
    sum(interest_rate * loan_amount) FILTER (loan_amount > 0)
        / sum(loan_amount) FILTER (loan_amount > 0 AND interest_rate IS NOT NULL) AS weighted_rate,
    arg_max(risk_category, $category_order) AS worst_category,
    min(start_date) AS first_start, max(start_date) AS last_start
FROM scored WHERE customer_id IS NOT NULL GROUP BY customer_id
