WITH $scored,
$feed,
opening AS (
    SELECT loan_id, arg_max(risk_category, $category_order) AS category
    FROM scored WHERE loan_id IS NOT NULL GROUP BY loan_id
),
closing AS (
    SELECT loan_id, if(change_type = 'delete', 'Not in book', risk_category) AS category
    FROM feed WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(opening.category, 'Not in book') AS from_category,
    coalesce(closing.category, opening.category) AS to_category,
    count(*) AS n_loans, count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS loan_share
FROM opening FULL JOIN closing USING (loan_id) GROUP BY from_category, to_category
