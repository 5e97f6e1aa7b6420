WITH $book, $csv_records, $legacy,
together AS (
    SELECT 1 AS source_no, * FROM book
    UNION ALL BY NAME SELECT 2 AS source_no, $loan_columns FROM csv_records
    UNION ALL BY NAME SELECT 3 AS source_no, * FROM legacy
)
SELECT DISTINCT ['book', 'csv', 'legacy'][source_no] AS source_name, $loan_columns
FROM together
QUALIFY loan_id IS NULL OR source_no = min(source_no) OVER (PARTITION BY loan_id)
