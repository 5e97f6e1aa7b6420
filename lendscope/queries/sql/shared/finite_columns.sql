* REPLACE (
    if(isfinite(loan_amount), loan_amount, NULL) AS loan_amount,
    if(isfinite(interest_rate), interest_rate, NULL) AS interest_rate,
    if(isfinite(credit_score), credit_score, NULL) AS credit_score,
    if(isfinite(debt_to_income_ratio), debt_to_income_ratio, NULL) AS debt_to_income_ratio,
    if(isfinite(payment_history_score), payment_history_score, NULL) AS payment_history_score
)
