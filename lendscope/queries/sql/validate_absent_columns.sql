WITH $legacy,
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM legacy) ON COLUMNS(*) INTO NAME column_name VALUE n
),
judged AS (
    SELECT column_name, $z_score AS z
    FROM (SELECT $numerical_values FROM (FROM legacy UNION ALL BY NAME SELECT NULL::DOUBLE AS loan_amount))
    WINDOW peers AS (PARTITION BY column_name)
),
checks AS (
    SELECT 'required_fields' AS rule_kind, column_name, n FROM null_counts WHERE column_name IN $required_fields
    UNION ALL SELECT 'numerical_fields', column_name, count(*) FILTER (abs(z) > 3) FROM judged GROUP BY column_name
    UNION ALL VALUES ('required_fields', 'payment_frequency', NULL), ('numerical_fields', 'payment_history_score', NULL)
)
SELECT rule_kind, column_name, n IS NULL AS is_absent, n AS n_failed,
    bool_and(rule_kind = 'numerical_fields' OR n IS NOT DISTINCT FROM 0) OVER () AS validation_status
FROM checks
