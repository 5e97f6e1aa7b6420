$measures,
correlations AS (
    SELECT name_a.measure AS column_x, name_b.measure AS column_y, coalesce(n_pairs, 0) AS n_pairs, correlation
    FROM measure_names AS name_a
    JOIN measure_names AS name_b ON true
    LEFT JOIN (
        SELECT a.measure_no AS no_a, b.measure_no AS no_b, count(*) AS n_pairs,
            if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
        FROM measures AS a JOIN measures AS b USING (row_no)
        WHERE a.x IS NOT NULL AND b.x IS NOT NULL
        GROUP BY no_a, no_b
    ) ON no_a = name_a.measure_no AND no_b = name_b.measure_no
)
