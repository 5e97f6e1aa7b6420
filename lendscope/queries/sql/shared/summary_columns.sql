count(*) AS total_loans,
count(*) FILTER (risk_category = 'Low Risk') AS low_risk,
count(*) FILTER (risk_category = 'Medium Risk') AS medium_risk,
count(*) FILTER (risk_category = 'High Risk') AS high_risk,
avg(loan_duration_days) AS avg_loan_duration,
fsum(loan_amount) AS total_loan_value
