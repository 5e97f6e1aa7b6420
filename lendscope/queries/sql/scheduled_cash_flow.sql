WITH $book,
terms AS (
    SELECT loan_amount, end_date,
        interest_rate / 100 / MAP {'WEEKLY': 52, 'BIWEEKLY': 26, 'MONTHLY': 12}[payment_frequency] AS r,
        MAP {'WEEKLY': INTERVAL 7 DAY, 'BIWEEKLY': INTERVAL 14 DAY, 'MONTHLY': INTERVAL 1 MONTH}[payment_frequency]
            AS period,
        list_filter(
            [(start_date + period * k)::DATE FOR k IN range(1, (end_date - start_date) // 7 + 1)],
            lambda due: due <= end_date
        ) AS fitting
    FROM book
    WHERE loan_amount > 0 AND interest_rate >= 0 AND end_date > start_date
        AND payment_frequency IN ('WEEKLY', 'BIWEEKLY', 'MONTHLY')
),
instalments AS (
    SELECT due,
        loan_amount * if(r = 0, 1 / n, r / (1 - pow(1 + r, -n))) AS payment,
        -- The balance is what the remaining instalments are worth, and the interest is r times that.
        payment * (1 - pow(1 + r, -(n - k + 1))) AS interest
    FROM (
        SELECT loan_amount, r, len(dues) AS n, generate_subscripts(dues, 1) AS k, unnest(dues) AS due
        FROM (SELECT *, if(fitting = [], [end_date], fitting) AS dues FROM terms)
    )
)
SELECT strftime(due, '%Y-%m') AS due_month, count(*) AS n_instalments,
    fsum(payment - interest) AS principal_due, fsum(interest) AS interest_due
FROM instalments GROUP BY due_month
