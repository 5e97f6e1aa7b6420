WITH $book, $feed,
moments AS (
    SELECT column_name, avg(x) AS mean_value, stddev_samp(x) AS std_dev
    FROM (SELECT $numerical_values FROM book) GROUP BY column_name HAVING count(DISTINCT x) > 1
)
SELECT update_id, column_name, loan_id, x AS column_value, (x - mean_value) / std_dev AS z_score
FROM (SELECT update_id, loan_id, $numerical_values FROM feed WHERE change_type <> 'delete')
JOIN moments USING (column_name)
WHERE abs(z_score) > 3
