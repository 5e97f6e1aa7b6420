WITH $feed,
states AS (
    SELECT loan_id, changed_at, arg_max(if(change_type = 'delete', 'deleted', risk_category), update_id) AS state
    FROM feed WHERE loan_id IS NOT NULL GROUP BY loan_id, changed_at
),
runs AS (
    SELECT loan_id, state, min(changed_at) AS valid_from, count(*) AS n_changes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at)
            - row_number() OVER (PARTITION BY loan_id, state ORDER BY changed_at) AS run
        FROM states
    )
    GROUP BY loan_id, state, run
)
SELECT loan_id, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to,
    state AS risk_category, n_changes
FROM runs QUALIFY state <> 'deleted'
