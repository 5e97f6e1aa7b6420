WITH $scored, $heatmap, $months, $correlations
SELECT * FROM (
    SELECT 'risk_distribution' AS dataset, risk_category AS row_label, 'count' AS column_label,
        count(*)::DOUBLE AS cell_value
    FROM scored GROUP BY risk_category
    UNION ALL
    SELECT 'amount_heatmap', risk_category, loan_purpose, avg_amount FROM heatmap
    UNION ALL
    SELECT 'monthly_metrics', start_month, unnest(['loan_amount', 'risk_score', 'loan_duration_days']),
        unnest([total_amount, avg_risk_score, avg_duration_days])
    FROM months
    UNION ALL
    SELECT 'correlation', column_x, column_y, correlation FROM correlations
)
WHERE cell_value IS NOT NULL
