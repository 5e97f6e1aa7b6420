WITH $scored,
dated AS (SELECT strftime(start_date, '%Y-%m') AS start_month, risk_score FROM scored WHERE start_date IS NOT NULL),
deciles AS (
    SELECT [scores[(k * len(scores) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT list(risk_score ORDER BY risk_score) AS scores FROM dated WHERE risk_score IS NOT NULL)
),
binned AS (
    SELECT start_month, if(risk_score IS NULL, 10, len(list_filter(cuts, lambda cut: cut < risk_score))) AS own_bin,
        unnest(range(11)) AS bin
    FROM (SELECT *, (SELECT cuts FROM deciles) AS cuts FROM dated)
),
shares AS (
    SELECT start_month, n_loans, (n + 0.5) / (n_loans + 5.5) AS p,
        (sum(n) OVER (PARTITION BY bin) + 0.5) / (sum(n_loans) OVER (PARTITION BY bin) + 5.5) AS q
    FROM (SELECT start_month, bin, count(*) AS n_loans, count(*) FILTER (bin = own_bin) AS n FROM binned GROUP BY ALL)
)
SELECT start_month, n_loans, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY start_month, n_loans
