WITH $book, $legacy,
value_sets AS (
    SELECT side, loan_id, count(*) AS n_rows, list_sort(list(DISTINCT COLUMNS(* EXCLUDE (side, loan_id)))) AS "\0"
    FROM (SELECT 'legacy' AS side, * FROM legacy UNION ALL BY NAME SELECT 'book' AS side, * FROM book)
    WHERE loan_id IS NOT NULL
    GROUP BY side, loan_id
),
compared AS (
    SELECT loan_id, a.n_rows AS legacy_rows, coalesce(b.n_rows, 0) AS book_rows,
        if(b.n_rows IS NULL, '', concat_ws(',',
            if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
            if(a.loan_amount IS DISTINCT FROM b.loan_amount, 'loan_amount', NULL),
            if(a.interest_rate IS DISTINCT FROM b.interest_rate, 'interest_rate', NULL),
            if(a.start_date IS DISTINCT FROM b.start_date, 'start_date', NULL),
            if(a.end_date IS DISTINCT FROM b.end_date, 'end_date', NULL),
            if(a.credit_score IS DISTINCT FROM b.credit_score, 'credit_score', NULL),
            if(a.debt_to_income_ratio IS DISTINCT FROM b.debt_to_income_ratio, 'debt_to_income_ratio', NULL)
        )) AS differing_columns
    FROM (FROM value_sets WHERE side = 'legacy') AS a
    LEFT JOIN (FROM value_sets WHERE side = 'book') AS b USING (loan_id)
)
SELECT loan_id, legacy_rows, book_rows,
    CASE WHEN book_rows = 0 THEN 'missing' WHEN differing_columns <> '' THEN 'different' ELSE 'equal' END AS status,
    differing_columns
FROM compared
