$book,
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM book) ON COLUMNS(*) INTO NAME column_name VALUE n
),
outlier_counts AS (
    SELECT column_name, count(*) FILTER (abs(z) > 3) AS n
    FROM (SELECT column_name, $z_score AS z FROM ($number_values) WINDOW peers AS (PARTITION BY column_name))
    GROUP BY column_name
)
