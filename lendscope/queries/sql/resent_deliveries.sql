WITH files AS (
    SELECT file_name, count(*) AS n_lines, arg_min(line_text, line_no) AS header,
        list(line_text ORDER BY line_text) AS content
    FROM loan_csv_lines WHERE trim(line_text, ' ') <> '' GROUP BY file_name HAVING n_lines > 1
)
SELECT file_name, min(file_name) OVER (PARTITION BY header, content) AS original_name, n_lines
FROM files QUALIFY file_name <> original_name
