WITH $csv_cells,
rules (rule_kind, column_name) AS (
    VALUES ('required_fields', 'LOAN_ID'), ('required_fields', 'Branch_No'),
        ('numerical_fields', 'LOAN_AMOUNT'), ('numerical_fields', 'Branch_No'), ('numerical_fields', 'officer_note')
),
checks AS (
    SELECT file_name, rule_kind, column_name, rule_kind = 'required_fields' AS required,
        min(column_no) FILTER (lower(trim(cell, ' ')) = lower(column_name)) AS column_no,
        arg_min(trim(cell, ' '), column_no) FILTER (lower(trim(cell, ' ')) = lower(column_name)) AS header_name
    FROM all_cells, rules WHERE is_header GROUP BY ALL
),
spread AS (
    SELECT file_name, column_no, count(*) FILTER (cell <> '') AS n_filled, count(as_number) AS n_numbers,
        avg(as_number) AS mean, stddev_samp(as_number) * (count(DISTINCT as_number) > 1)::INTEGER AS deviation
    FROM record_cells GROUP BY ALL
),
outliers AS (
    SELECT file_name, column_no, count(*) FILTER (deviation > 0 AND abs(as_number - mean) > 3 * deviation) AS n_outliers
    FROM record_cells JOIN spread USING (file_name, column_no) GROUP BY ALL
),
findings AS (
    SELECT file_name, rule_kind, column_name, header_name,
        if(header_name IS NULL, NULL, coalesce(if(required, n_filled, n_numbers), 0)) AS n_values,
        if(header_name IS NULL, NULL, coalesce(if(required, n_records - n_values, n_outliers), 0)) AS n_failed,
        if(required, NULL, mean) AS mean_value, if(required, NULL, deviation) AS std_dev
    FROM checks LEFT JOIN spread USING (file_name, column_no) LEFT JOIN outliers USING (file_name, column_no)
    LEFT JOIN (SELECT file_name, count(DISTINCT line_no) AS n_records FROM record_cells GROUP BY ALL) USING (file_name)
)
SELECT *, bool_and(rule_kind <> 'required_fields' OR n_failed IS NOT DISTINCT FROM 0) OVER (PARTITION BY file_name)
    AS validation_status
FROM findings
