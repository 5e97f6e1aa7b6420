WITH $checked
SELECT coalesce(strftime(start_date, '%Y-%m'), 'unknown') AS start_month, count(*) AS n_rows,
    count(*) FILTER (len(lacking) > 0) AS n_incomplete,
    count(*) FILTER (len(outlying) > 0) AS n_outlier_rows,
    count(*) FILTER (flagged) AS n_flagged,
    coalesce(fsum(loan_amount) FILTER (flagged), 0) AS flagged_amount,
    coalesce(fsum(loan_amount) FILTER (NOT flagged), 0) AS clean_amount,
    n_incomplete = 0 AS validation_status
FROM (SELECT *, len(lacking) + len(outlying) > 0 AS flagged FROM checked)
GROUP BY start_month
