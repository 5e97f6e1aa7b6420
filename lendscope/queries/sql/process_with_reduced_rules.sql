WITH $legacy
SELECT * EXCLUDE (dates),
    credit_score * -0.4::DOUBLE AS credit_score_weighted,
    debt_to_income_ratio * 0.3::DOUBLE AS debt_to_income_ratio_weighted,
    credit_score_weighted + debt_to_income_ratio_weighted AS risk_score,
    $risk_category AS risk_category,
    (dates[2] - dates[1])::INTEGER AS loan_duration_days
FROM legacy_with_text
