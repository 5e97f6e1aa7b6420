WITH $book,
numbers AS ($number_values),
stored_nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE n_null
),
profile AS (
    SELECT column_name, n_null, (SELECT count(*) FROM loans) - n_null - count(x) AS n_non_finite, count(x) AS n_values,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
        stddev_samp(x) * (min_value < max_value)::INTEGER AS std_dev,
        mean_value - 3 * std_dev AS lower_limit, mean_value + 3 * std_dev AS upper_limit
    FROM numbers JOIN stored_nulls USING (column_name) GROUP BY column_name, n_null
)
SELECT profile.*,
    count(*) FILTER (std_dev > 0 AND x < lower_limit) AS n_below,
    count(*) FILTER (std_dev > 0 AND x > upper_limit) AS n_above
FROM profile JOIN numbers USING (column_name) GROUP BY ALL
