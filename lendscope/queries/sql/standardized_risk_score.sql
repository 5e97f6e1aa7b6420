WITH $scored,
terms AS (
    SELECT *, weight * $z_score AS term
    FROM (
        SELECT row_no, loan_id, customer_id, risk_score, unnest([-0.4, 0.3, -0.2, 0.1]) AS weight,
            unnest([credit_score, debt_to_income_ratio, payment_history_score, loan_amount]) AS x
        FROM (SELECT *, row_number() OVER () AS row_no FROM scored)
    )
    WINDOW peers AS (PARTITION BY weight)
)
SELECT loan_id, customer_id, risk_score, if(count(term) = 4, sum(term), NULL) AS standardized_score
FROM terms GROUP BY row_no, loan_id, customer_id, risk_score
