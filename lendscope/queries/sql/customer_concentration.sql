WITH $scored,
customers AS (
    SELECT category, customer_id, fsum(loan_amount) AS amount
    FROM (SELECT *, unnest([risk_category, 'ALL']) AS category FROM scored)
    WHERE customer_id IS NOT NULL AND loan_amount > 0 GROUP BY category, customer_id
),
shares AS (
    SELECT category, amount, amount / sum(amount) OVER peers AS share, count(*) OVER peers AS n,
        row_number() OVER (peers ORDER BY amount) AS i
    FROM customers WINDOW peers AS (PARTITION BY category)
)
SELECT category AS risk_category, count(*) AS n_customers, fsum(amount) AS total_amount,
    sum(share * share) AS herfindahl, sum(share) FILTER (i > n - ceil(n / 100)) AS top_percent_share,
    sum((2 * i - n - 1) * share / n) AS gini
FROM shares GROUP BY category
