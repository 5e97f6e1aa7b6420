WITH $scored,
usable AS (
    SELECT kept.*, defaulted, observed_on - start_date AS days_observed, end_date - DATE '2024-12-31' AS days_left
    FROM (
        FROM scored WHERE loan_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY len($null_columns), $loan_columns) = 1
    ) AS kept
    LEFT JOIN loan_outcomes ON kept.loan_id = loan_outcomes.loan_id AND defaulted IS NOT NULL
        AND observed_on BETWEEN start_date AND DATE '2024-12-31'
    WHERE loan_amount > 0 AND DATE '1970-01-01' < start_date AND start_date < end_date AND end_date < DATE '2099-12-31'
),
rated AS (
    SELECT *, sum(defaulted::INTEGER) OVER peers / nullif(sum(days_observed) OVER peers, 0) AS hazard
    FROM usable WINDOW peers AS (PARTITION BY risk_category)
)
SELECT loan_id, customer_id, risk_category, loan_amount * days_left / loan_duration_days AS exposure,
    coalesce(defaulted, false) AS in_default,
    if(in_default, 1, 1 - exp(-hazard * least(days_left, 365))) AS default_probability,
    if(in_default, 1, 1 - exp(-hazard * days_left)) AS lifetime_probability,
    0.45 * exposure * default_probability AS expected_loss, 0.45 * exposure * lifetime_probability AS lifetime_loss
FROM rated WHERE start_date <= DATE '2024-12-31' AND days_left > 0
