WITH $book
SELECT coalesce(array_to_string(missing, ','), '') AS missing_columns, count(*) AS n_rows,
    n_rows / (SELECT count(*) FROM book) AS row_share,
    len(list_filter(missing, lambda name: name IN $required_fields)) > 0 AS fails_validation,
    list_has_any(missing, ['credit_score', 'debt_to_income_ratio', 'payment_history_score', 'loan_amount'])
        AS unscorable
FROM (SELECT $null_columns AS missing FROM book)
GROUP BY missing
