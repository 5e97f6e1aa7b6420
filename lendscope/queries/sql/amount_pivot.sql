WITH $scored, $heatmap
SELECT risk_category,
    max(avg_amount) FILTER (loan_purpose = 'BUSINESS') AS business,
    max(avg_amount) FILTER (loan_purpose = 'DEBT_CONSOLIDATION') AS debt_consolidation,
    max(avg_amount) FILTER (loan_purpose = 'EDUCATION') AS education,
    max(avg_amount) FILTER (loan_purpose = 'HOME_IMPROVEMENT') AS home_improvement,
    max(avg_amount) FILTER (loan_purpose = 'MAJOR_PURCHASE') AS major_purchase
FROM heatmap WHERE loan_purpose IN $purposes GROUP BY risk_category
