WITH $scored
SELECT * REPLACE (
    nullif(loan_id, '') AS loan_id,
    nullif(customer_id, '') AS customer_id,
    nullif(payment_frequency, '') AS payment_frequency,
    nullif(loan_purpose, '') AS loan_purpose
)
FROM scored
