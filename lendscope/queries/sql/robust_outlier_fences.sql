WITH $book,
centred AS (
    SELECT *, median(x) OVER (PARTITION BY column_name) AS median_value
    FROM ($number_values) WHERE column_name <> 'payment_history_score'
),
spread AS (SELECT *, median(abs(x - median_value)) OVER (PARTITION BY column_name) AS median_deviation FROM centred)
SELECT column_name, count(x) AS n_values, median_value, median_deviation,
    median_value - 3 * 1.4826 * median_deviation AS lower_limit,
    median_value + 3 * 1.4826 * median_deviation AS upper_limit,
    count(*) FILTER (median_deviation > 0 AND abs(x - median_value) > 3 * 1.4826 * median_deviation) AS n_outliers
FROM spread GROUP BY column_name, median_value, median_deviation
