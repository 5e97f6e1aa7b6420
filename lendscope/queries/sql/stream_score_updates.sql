WITH $feed
SELECT update_id, loan_id, changed_at, risk_score, risk_category, loan_duration_days,
    len($lacking_fields) = 0 AS is_complete
FROM feed WHERE change_type <> 'delete'
