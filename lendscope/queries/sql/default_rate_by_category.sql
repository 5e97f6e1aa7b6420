WITH $scored
SELECT year(start_date)::INTEGER AS start_year, risk_category, count(*) AS n_loans, count(defaulted) AS n_labelled,
    count(*) FILTER (defaulted) AS n_defaults, avg(defaulted::INTEGER) AS default_rate,
    coalesce(fsum(loan_amount) FILTER (defaulted), 0) AS defaulted_amount
FROM scored LEFT JOIN loan_outcomes USING (loan_id)
WHERE start_date IS NOT NULL GROUP BY start_year, risk_category
