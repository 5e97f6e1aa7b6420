WITH $scored,
visits AS (
    SELECT customer_id, start_date, arg_max(risk_category, $category_order) AS category
    FROM scored WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY customer_id, start_date
),
steps AS (
    SELECT category AS from_category, lead(category) OVER timeline AS to_category,
        lead(start_date) OVER timeline - start_date AS gap
    FROM visits WINDOW timeline AS (PARTITION BY customer_id ORDER BY start_date)
)
SELECT from_category, to_category, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS transition_share, avg(gap) AS avg_gap_days
FROM steps WHERE to_category IS NOT NULL GROUP BY from_category, to_category
