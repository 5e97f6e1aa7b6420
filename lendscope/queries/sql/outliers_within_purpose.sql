WITH $book,
in_book AS (
    SELECT *, abs($z_score) > 3 AS book_outlier
    FROM (SELECT loan_id, loan_purpose, $numerical_values FROM book)
    WINDOW peers AS (PARTITION BY column_name)
)
SELECT loan_id, loan_purpose, column_name, x AS column_value, $z_score AS z_score, book_outlier
FROM in_book
WINDOW peers AS (PARTITION BY column_name, loan_purpose)
QUALIFY abs(z_score) > 3
