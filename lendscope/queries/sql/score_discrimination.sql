WITH $scored,
predictors AS (
    SELECT unnest(range(5)) AS predictor_no,
        unnest(['risk_score', 'credit_score', 'debt_to_income_ratio', 'payment_history_score', 'loan_amount'])
            AS predictor
),
labelled AS (
    SELECT defaulted, unnest(range(5)) AS predictor_no,
        unnest([
            risk_score, credit_score_weighted, debt_to_income_ratio_weighted, payment_history_score_weighted,
            loan_amount_weighted
        ]) AS x
    FROM scored JOIN loan_outcomes USING (loan_id) WHERE risk_score IS NOT NULL AND defaulted IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER so_far + count(*) OVER so_far) / 2 AS mean_rank,
        count(*) FILTER (defaulted) OVER so_far / nullif(count(*) FILTER (defaulted) OVER peers, 0) AS bad_share,
        count(*) FILTER (NOT defaulted) OVER so_far / nullif(count(*) FILTER (NOT defaulted) OVER peers, 0) AS good_share
    FROM labelled WINDOW peers AS (PARTITION BY predictor_no), so_far AS (PARTITION BY predictor_no ORDER BY x)
)
SELECT predictor, count(*) FILTER (defaulted) AS n_defaults, count(*) FILTER (NOT defaulted) AS n_good,
    (avg(mean_rank) FILTER (defaulted) - (n_defaults + 1) / 2) / nullif(n_good, 0) AS auc,
    max(abs(bad_share - good_share)) AS ks
FROM predictors LEFT JOIN ranked USING (predictor_no) GROUP BY predictor
