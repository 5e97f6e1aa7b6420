WITH $scored, $measures,
ranks AS (
    SELECT row_no, measure_no,
        rank() OVER (PARTITION BY measure_no ORDER BY x) + (count(*) OVER (PARTITION BY measure_no, x) - 1) / 2 AS r
    FROM (FROM measures QUALIFY count(x) OVER (PARTITION BY row_no) = 6)
),
pairs AS (
    SELECT a.measure_no AS no_a, b.measure_no AS no_b, count(*) AS n,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS rank_correlation
    FROM ranks AS a JOIN ranks AS b USING (row_no) GROUP BY no_a, no_b
)
SELECT name_a.measure AS column_x, name_b.measure AS column_y, coalesce(n, 0) AS n_rows, rank_correlation
FROM measure_names AS name_a
JOIN measure_names AS name_b ON name_a.measure_no < name_b.measure_no
LEFT JOIN pairs ON no_a = name_a.measure_no AND no_b = name_b.measure_no
