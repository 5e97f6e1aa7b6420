WITH $book_counts,
counts AS (
    SELECT 'required_fields' AS rule_kind, * FROM null_counts UNION ALL SELECT 'numerical_fields', * FROM outlier_counts
)
SELECT rule_id, rule_set, rule_kind, column_name, n IS NULL AS is_absent, n AS n_failed,
    bool_and(rule_kind = 'numerical_fields' OR n IS NOT DISTINCT FROM 0) OVER (PARTITION BY rule_set)
        AS validation_status
FROM config_rules LEFT JOIN counts USING (rule_kind, column_name)
WHERE rule_kind IN ('required_fields', 'numerical_fields')
