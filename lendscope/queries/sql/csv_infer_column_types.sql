WITH $csv_cells
SELECT file_name, column_no::INTEGER AS column_no, column_name, count(cell) AS n_values,
    CASE
        WHEN n_values = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
        WHEN count(as_number) = n_values THEN 'double'
        WHEN count(as_date) = n_values THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM header_cells LEFT JOIN (FROM record_cells WHERE trim(cell, ' ') <> '') USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
