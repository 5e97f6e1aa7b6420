WITH reports AS (
    SELECT report_month, unnest(['reported', 'restated']) AS basis
    FROM (SELECT DISTINCT strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m') AS report_month FROM loan_updates)
),
winners AS (
    SELECT * FROM reports JOIN loan_updates
        ON strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m') <= report_month
    WHERE loan_id IS NOT NULL
        AND (basis = 'restated' OR strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') <= report_month)
    QUALIFY row_number() OVER (PARTITION BY report_month, basis, loan_id ORDER BY changed_at DESC, update_id DESC) = 1
),
books AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(reports) FROM reports), recursive := true) FROM loans)
    ANTI JOIN winners USING (report_month, basis, loan_id)
    UNION ALL
    SELECT $loan_columns, report_month, basis FROM winners WHERE change_type <> 'delete'
)
SELECT report_month, basis, count(books.basis) AS total_loans,
    fsum(loan_amount) FILTER (isfinite(loan_amount)) AS total_loan_value, avg(end_date - start_date) AS avg_loan_duration
FROM reports LEFT JOIN books USING (report_month, basis) GROUP BY report_month, basis
