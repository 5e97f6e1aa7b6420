WITH $checked
SELECT $loan_columns,
    array_to_string(['null:' || name FOR name IN lacking] || ['outlier:' || name FOR name IN outlying], ',') AS reasons
FROM checked WHERE len(lacking) + len(outlying) > 0
