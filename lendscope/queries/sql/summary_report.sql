WITH $scored
SELECT $summary_columns FROM scored
