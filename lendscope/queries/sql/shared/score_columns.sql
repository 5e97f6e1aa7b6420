credit_score * -0.4::DOUBLE AS credit_score_weighted,
debt_to_income_ratio * 0.3::DOUBLE AS debt_to_income_ratio_weighted,
payment_history_score * -0.2::DOUBLE AS payment_history_score_weighted,
loan_amount * 0.1::DOUBLE AS loan_amount_weighted,
credit_score_weighted + debt_to_income_ratio_weighted + payment_history_score_weighted + loan_amount_weighted
    AS risk_score,
$risk_category AS risk_category,
(end_date - start_date)::INTEGER AS loan_duration_days
