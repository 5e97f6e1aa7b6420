feed AS (SELECT *, $score_columns FROM (SELECT DISTINCT $finite_columns FROM loan_updates))
