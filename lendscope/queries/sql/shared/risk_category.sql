CASE WHEN risk_score <= 30 THEN 'Low Risk' WHEN risk_score <= 70 THEN 'Medium Risk' ELSE 'High Risk' END
