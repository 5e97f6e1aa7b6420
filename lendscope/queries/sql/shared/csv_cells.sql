all_cells AS (
    SELECT * EXCLUDE (raw),
        if(regexp_full_match(raw, '".*"'), replace(raw[2:-2], '""', '"'), raw) AS cell
    FROM (
        SELECT file_name, line_no, line_text, is_header, len(cells) AS width,
            generate_subscripts(cells, 1) AS column_no, unnest(cells) AS raw
        FROM (
            SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
            FROM loan_csv_lines
        )
        WHERE is_header OR trim(line_text, ' ') <> ''
    )
),
header_cells AS (
    SELECT file_name, column_no, width AS header_width, lower(trim(cell, ' ')) AS column_name
    FROM all_cells WHERE is_header
),
record_cells AS (
    SELECT *,
        if(
            regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL
        ) AS as_number,
        if(
            regexp_full_match(cell, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(cell) >= '0001',
            try_cast(cell AS DATE), NULL
        ) AS as_date
    FROM all_cells WHERE NOT is_header
),
named_cells AS (
    SELECT *,
        cell <> '' AND CASE
            WHEN column_name IN ('start_date', 'end_date') THEN as_date IS NULL
            WHEN column_name IN (
                'loan_amount', 'interest_rate', 'credit_score', 'debt_to_income_ratio', 'payment_history_score'
            ) THEN as_number IS NULL
            ELSE false
        END AS unreadable
    FROM record_cells
    LEFT JOIN (SELECT file_name, column_name, min(column_no) AS column_no FROM header_cells GROUP BY ALL)
        USING (file_name, column_no)
)
