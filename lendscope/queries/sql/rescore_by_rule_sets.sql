WITH $scored,
weight_sets AS (
    SELECT rule_set, list({'place': place, 'weight': weight} ORDER BY rule_id) AS terms
    FROM (
        SELECT *,
            list_position(
                ['loan_amount', 'interest_rate', 'credit_score', 'debt_to_income_ratio', 'payment_history_score'],
                column_name
            ) AS place
        FROM config_rules WHERE rule_kind = 'risk_weights'
    )
    GROUP BY rule_set HAVING count(*) = count(place) FILTER (isfinite(weight))
),
rescored AS (
    SELECT weights.rule_set, old_category, loan_amount,
        list_reduce([numbers[term.place] * term.weight FOR term IN weights.terms], lambda a, b: a + b) AS risk_score
    FROM (
        SELECT risk_category AS old_category, loan_amount,
            [loan_amount, interest_rate, credit_score, debt_to_income_ratio, payment_history_score] AS numbers,
            unnest((SELECT list(weight_sets) FROM weight_sets)) AS weights
        FROM scored
    )
)
SELECT rule_set, old_category AS risk_category, $risk_category AS new_category,
    count(*) AS n_loans, coalesce(fsum(loan_amount), 0) AS total_amount
FROM rescored GROUP BY ALL
