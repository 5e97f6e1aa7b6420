$book,
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM book),
outlying AS (
    SELECT row_no, list(column_name ORDER BY field_no) AS fields
    FROM (
        SELECT *, $z_score AS z
        FROM (SELECT row_no, unnest([1, 2, 3, 4]) AS field_no, $numerical_values FROM numbered)
        WINDOW peers AS (PARTITION BY column_name)
    )
    WHERE abs(z) > 3
    GROUP BY row_no
),
checked AS (
    SELECT $loan_columns, $lacking_fields AS lacking, coalesce(fields, []) AS outlying
    FROM numbered LEFT JOIN outlying USING (row_no)
)
