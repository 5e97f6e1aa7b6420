WITH $feed
SELECT window_start, count(*) AS n_loans, coalesce(fsum(loan_amount), 0) AS total_amount,
    avg(risk_score) AS avg_risk_score, avg((risk_category = 'High Risk')::INTEGER) AS high_risk_share
FROM (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM feed WHERE change_type = 'insert'
)
GROUP BY window_start
