WITH $book
SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_rows
FROM book WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY len($null_columns), $loan_columns) = 1
