$csv_cells,
csv_records AS (
    SELECT file_name, line_no,
        max(nullif(cell, '')) FILTER (column_name = 'loan_id') AS loan_id,
        max(nullif(cell, '')) FILTER (column_name = 'customer_id') AS customer_id,
        max(as_number) FILTER (column_name = 'loan_amount') AS loan_amount,
        max(as_number) FILTER (column_name = 'interest_rate') AS interest_rate,
        max(as_date) FILTER (column_name = 'start_date') AS start_date,
        max(as_date) FILTER (column_name = 'end_date') AS end_date,
        max(nullif(cell, '')) FILTER (column_name = 'payment_frequency') AS payment_frequency,
        max(nullif(cell, '')) FILTER (column_name = 'loan_purpose') AS loan_purpose,
        max(as_number) FILTER (column_name = 'credit_score') AS credit_score,
        max(as_number) FILTER (column_name = 'debt_to_income_ratio') AS debt_to_income_ratio,
        max(as_number) FILTER (column_name = 'payment_history_score') AS payment_history_score,
        bool_or(unreadable OR width <> header_width) AS malformed
    FROM named_cells JOIN (SELECT DISTINCT file_name, header_width FROM header_cells) USING (file_name)
    GROUP BY file_name, line_no
)
