WITH $csv_records,
files AS (
    SELECT file_name,
        list_filter(
            ['loan_id', 'customer_id', 'loan_amount', 'start_date', 'end_date', 'interest_rate', 'payment_frequency'],
            lambda field: NOT list_contains(names, field)
        ) AS absent
    FROM (SELECT file_name, list(column_name) AS names FROM header_cells GROUP BY file_name)
),
null_counts AS (
    SELECT file_name, count(*) AS n_records,
        sum(len(list_filter($lacking_fields, lambda name: NOT list_contains(absent, name))))::BIGINT AS n_nulls
    FROM csv_records JOIN files USING (file_name) GROUP BY file_name
),
outlier_counts AS (
    SELECT file_name, count(*) FILTER (abs(z) > 3) AS n
    FROM (
        SELECT file_name, $z_score AS z FROM (SELECT file_name, $numerical_values FROM csv_records)
        WINDOW peers AS (PARTITION BY file_name, column_name)
    )
    GROUP BY file_name
)
SELECT file_name, coalesce(n_records, 0) AS total_records,
    coalesce(array_to_string(absent, ','), '') AS absent_required,
    coalesce(n_nulls, 0) AS required_nulls, coalesce(n, 0) AS n_outliers,
    absent = [] AND required_nulls = 0 AS validation_status
FROM files LEFT JOIN null_counts USING (file_name) LEFT JOIN outlier_counts USING (file_name)
