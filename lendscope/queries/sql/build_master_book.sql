WITH $book, $csv_records, $legacy,
unstandardized AS (
    SELECT DISTINCT 1 AS source_no, $finite_columns FROM loan_updates
    UNION ALL BY NAME SELECT 2 AS source_no, * FROM book
    UNION ALL BY NAME SELECT 3 AS source_no, $loan_columns FROM csv_records
    UNION ALL BY NAME SELECT 4 AS source_no, * FROM legacy
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_rows, $score_columns
    FROM ($standardized) WHERE regexp_full_match(loan_id, 'LOAN[0-9]+')
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY source_no, changed_at DESC, update_id DESC, len($null_columns), $loan_columns
    ) = 1
)
SELECT $loan_columns, ['feed', 'book', 'csv', 'legacy'][source_no] AS source_name, n_rows,
    risk_score, risk_category, loan_duration_days, len($lacking_fields) = 0 AS is_complete
FROM winners WHERE change_type IS DISTINCT FROM 'delete'
