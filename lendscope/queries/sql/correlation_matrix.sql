WITH $scored, $correlations
SELECT *, round_even(correlation, 2) AS correlation_label FROM correlations
