WITH judged AS (
    SELECT *, $z_score AS z FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM events) WINDOW peers AS ()
),
counts AS (
    SELECT count(*) AS n,
        [n - count(event_id), n - count(ts), n - count(user_id), n - count(event_type)] AS n_nulls,
        count(*) FILTER (abs(z) > 3) AS n_outliers
    FROM judged
)
SELECT unnest(['total_records', 'null_count', 'null_count', 'null_count', 'null_count', 'outliers']) AS check_name,
    unnest(['*', 'event_id', 'ts', 'user_id', 'event_type', 'value']) AS column_name,
    unnest([n] || n_nulls || [n_outliers]) AS n_rows,
    list_sum(n_nulls) = 0 AS validation_status
FROM counts
