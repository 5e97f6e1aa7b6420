WITH $scored, $heatmap
SELECT *, round_even(avg_amount, 0) AS amount_label FROM heatmap
