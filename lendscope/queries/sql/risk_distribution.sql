WITH $scored
SELECT risk_category, $category_order AS category_order, count(*) AS n_loans,
    n_loans / (SELECT count(*) FROM scored) AS loan_share, count(*) - count(risk_score) AS n_unscored
FROM scored GROUP BY risk_category
