WITH $scored, $months
SELECT * EXCLUDE (n_loans) FROM months
