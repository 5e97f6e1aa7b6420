WITH $scored,
terms AS (
    SELECT category, risk_score,
        unnest(['credit_score', 'debt_to_income_ratio', 'payment_history_score', 'loan_amount']) AS factor,
        unnest([
            credit_score_weighted, debt_to_income_ratio_weighted, payment_history_score_weighted, loan_amount_weighted
        ]) AS term
    FROM (SELECT *, unnest([risk_category, 'ALL']) AS category FROM scored WHERE risk_score IS NOT NULL)
)
SELECT category AS risk_category, factor, count(*) AS n_loans, avg(term) AS mean_term,
    if(min(risk_score) < max(risk_score), covar_samp(term, risk_score) / var_samp(risk_score), NULL) AS variance_share
FROM terms GROUP BY category, factor
