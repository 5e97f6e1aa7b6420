WITH $book,
bookings AS (
    SELECT DISTINCT loan_id, customer_id, loan_amount, start_date, end_date FROM book
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND loan_amount > 0 AND end_date > start_date
),
days AS (
    SELECT a.customer_id, a.start_date, count(b.loan_id) AS open_loans, coalesce(fsum(b.loan_amount), 0) AS open_amount
    FROM (SELECT DISTINCT customer_id, start_date FROM bookings) AS a
    LEFT JOIN bookings AS b
        ON a.customer_id = b.customer_id AND b.start_date < a.start_date AND b.end_date > a.start_date
    GROUP BY a.customer_id, a.start_date
)
SELECT * FROM bookings JOIN days USING (customer_id, start_date)
