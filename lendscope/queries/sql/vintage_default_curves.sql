WITH decided AS (
    SELECT min(start_date) FILTER (start_date > DATE '1970-01-01' AND start_date < DATE '2099-12-31') AS started,
        observed_on, defaulted
    FROM loans JOIN loan_outcomes USING (loan_id)
    WHERE defaulted IS NOT NULL GROUP BY loan_id, observed_on, defaulted
),
observed AS (
    SELECT strftime(started, '%Y') || '-Q' || quarter(started) AS start_quarter, defaulted,
        date_diff('month', started, observed_on)::INTEGER AS age
    FROM decided WHERE observed_on >= started
),
steps AS (
    SELECT start_quarter, months_on_book, count(*) AS n_at_risk,
        count(*) FILTER (defaulted AND age = months_on_book) AS n_defaults
    FROM (SELECT DISTINCT start_quarter, age AS months_on_book FROM observed) JOIN observed USING (start_quarter)
    WHERE age >= months_on_book GROUP BY start_quarter, months_on_book
    UNION ALL
    SELECT 'unknown', NULL, count(*), count(*) FILTER (defaulted) FROM decided WHERE started IS NULL HAVING count(*) > 0
)
SELECT *, 1 - product(1 - n_defaults / n_at_risk) OVER (PARTITION BY start_quarter ORDER BY months_on_book)
    AS cumulative_default_rate
FROM steps
