WITH $csv_records
SELECT file_name, risk_category, count(*) AS n_loans, count(*) FILTER (len($lacking_fields) > 0) AS n_incomplete,
    coalesce(fsum(loan_amount), 0) AS total_amount
FROM (SELECT *, $score_columns FROM csv_records) GROUP BY file_name, risk_category
