heatmap AS (
    SELECT risk_category, loan_purpose, n_loans,
        sign(units) * (whole + (2 * rest > divisor OR (2 * rest = divisor AND whole % 2 = 1))::INTEGER) / 100
            AS avg_amount
    FROM (
        SELECT risk_category, loan_purpose, count(*) AS n_loans,
            sum((loan_amount::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT) AS units,
            n_loans * 100 AS divisor, abs(units) // divisor AS whole, abs(units) % divisor AS rest
        FROM scored
        WHERE loan_purpose IS NOT NULL AND loan_amount IS NOT NULL
        GROUP BY risk_category, loan_purpose
    )
)
