winners AS (
    SELECT * FROM loan_updates WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM loans ANTI JOIN winners USING (loan_id)
    UNION ALL
    SELECT $loan_columns, update_id FROM winners WHERE change_type <> 'delete'
),
scored AS (SELECT *, $score_columns FROM (SELECT $finite_columns FROM merged))
