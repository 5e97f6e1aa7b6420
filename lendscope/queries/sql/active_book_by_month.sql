WITH $scored
SELECT month_end, risk_category, count(*) AS n_active, coalesce(fsum(loan_amount), 0) AS active_amount,
    coalesce(fsum(loan_amount) FILTER (last_day(end_date) = last_day(month_end + 1)), 0) AS maturing_amount
FROM (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))) AS month_end
    FROM scored
)
WHERE start_date <= month_end AND end_date > month_end
GROUP BY month_end, risk_category
