book AS (SELECT $finite_columns FROM loans)
