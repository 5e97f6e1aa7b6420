WITH $book,
verdicts AS (
    SELECT regexp_full_match(loan_id, 'LOAN[0-9]{8,}') AS loan_id,
        regexp_full_match(customer_id, 'CUST[0-9]{6,}') AS customer_id,
        loan_amount > 0 AS loan_amount,
        interest_rate BETWEEN 1 AND 15 AS interest_rate,
        end_date > start_date AS end_date,
        payment_frequency IN ('MONTHLY', 'WEEKLY', 'BIWEEKLY') AS payment_frequency,
        loan_purpose IN $purposes AS loan_purpose,
        credit_score BETWEEN 300 AND 850 AS credit_score,
        debt_to_income_ratio BETWEEN 0 AND 1 AS debt_to_income_ratio,
        payment_history_score BETWEEN 0 AND 100 AS payment_history_score
    FROM (FROM book UNION ALL BY NAME SELECT NULL::DOUBLE AS loan_amount)
)
SELECT column_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_violations,
    n_violations / nullif(n_checked, 0) AS violation_share
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
