WITH $scored
SELECT loan_id, risk_score, n - c + 1 AS risk_rank, c / n AS score_percentile,
    ((10 * c + n - 1) // n)::INTEGER AS risk_decile
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (ORDER BY risk_score) AS c FROM scored WHERE risk_score IS NOT NULL)
