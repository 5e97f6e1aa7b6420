WITH $scored,
placed AS (
    SELECT (ceil(ceil(risk_score) / 10) * 10)::BIGINT AS cutoff, loan_amount, defaulted
    FROM scored LEFT JOIN loan_outcomes USING (loan_id) WHERE risk_score IS NOT NULL
)
SELECT DISTINCT ON (cutoff) cutoff, count(*) OVER so_far AS n_loans, n_loans / count(*) OVER () AS loan_share,
    sum(loan_amount) OVER so_far AS total_amount, count(defaulted) OVER so_far AS n_labelled,
    avg(defaulted::INTEGER) OVER so_far AS default_rate
FROM placed WINDOW so_far AS (ORDER BY cutoff)
