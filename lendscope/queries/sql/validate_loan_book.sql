WITH $book_counts,
checks AS (
    SELECT 'total_records' AS check_name, '*' AS column_name, count(*) AS n_rows FROM book
    UNION ALL SELECT 'null_count', column_name, n FROM null_counts WHERE column_name IN $required_fields
    UNION ALL SELECT 'outliers', column_name, n FROM outlier_counts WHERE column_name <> 'payment_history_score'
)
SELECT *, bool_and(check_name <> 'null_count' OR n_rows = 0) OVER () AS validation_status FROM checks
