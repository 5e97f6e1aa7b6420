WITH $scored, $months,
calendar AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)),
        '%Y-%m') AS start_month
    FROM book
),
series AS (
    SELECT start_month, coalesce(n_loans, 0) AS n_loans, coalesce(total_amount, 0) AS total_amount
    FROM calendar LEFT JOIN months USING (start_month)
)
SELECT *, sum(total_amount) OVER timeline AS running_amount,
    if(row_number() OVER timeline > 2, avg(total_amount) OVER (timeline ROWS 2 PRECEDING), NULL) AS moving_avg_amount,
    total_amount / nullif(lag(total_amount, 12) OVER timeline, 0) - 1 AS yearly_growth
FROM series WINDOW timeline AS (ORDER BY start_month)
