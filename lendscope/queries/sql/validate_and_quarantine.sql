WITH $scored
SELECT if(lacking = [], 'accepted', 'quarantine') AS destination,
    if(lacking = [], risk_category, array_to_string(lacking, ',')) AS label,
    count(*) AS n_rows, coalesce(fsum(loan_amount), 0) AS total_amount
FROM (SELECT *, $lacking_fields AS lacking FROM scored)
GROUP BY destination, label
