WITH plain AS (
    SELECT *,
        list_transform(
            [loan_id, customer_id, payment_frequency, loan_purpose],
            lambda written: translate(trim(written, ' '), 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_')
        ) AS texts,
        list_transform(texts[1:2], lambda id: regexp_replace(id, '^(LOAN|CUST)?0*', '')) AS digits,
        -- Each number in units of its last decimal, first exactly and then rounded half-even.
        list_transform(
            [loan_amount, interest_rate, credit_score, debt_to_income_ratio, payment_history_score],
            lambda x, i: x::VARCHAR::DECIMAL(32, 17) * [100, 100, 1, 1000, 1][i]::DECIMAL(4, 0)
        ) AS exact,
        list_transform(exact, lambda x: if(abs(x % 2) = 0.5, trunc(x), round(x))::DOUBLE) AS units
    FROM unstandardized
)
SELECT * EXCLUDE (texts, digits, exact, units) REPLACE (
    if(regexp_full_match(texts[1], '(LOAN)?[0-9]+'), 'LOAN' || repeat('0', 8 - len(digits[1])) || digits[1], loan_id)
        AS loan_id,
    if(regexp_full_match(texts[2], '(CUST)?[0-9]+'), 'CUST' || repeat('0', 6 - len(digits[2])) || digits[2], customer_id)
        AS customer_id,
    units[1] / 100 AS loan_amount,
    CASE WHEN units[2] < 100 THEN 1 WHEN units[2] > 1500 THEN 15 ELSE units[2] / 100 END AS interest_rate,
    if(texts[3] IN ('MONTHLY', 'WEEKLY', 'BIWEEKLY'), texts[3], payment_frequency) AS payment_frequency,
    if(texts[4] IN $purposes, texts[4], loan_purpose) AS loan_purpose,
    CASE WHEN units[3] < 300 THEN 300 WHEN units[3] > 850 THEN 850 ELSE units[3] END AS credit_score,
    CASE WHEN units[4] < 0 THEN 0 WHEN units[4] > 1000 THEN 1 ELSE units[4] / 1000 END AS debt_to_income_ratio,
    CASE WHEN units[5] < 0 THEN 0 WHEN units[5] > 100 THEN 100 ELSE units[5] END AS payment_history_score
)
FROM plain
