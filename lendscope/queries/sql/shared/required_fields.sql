('loan_id', 'customer_id', 'loan_amount', 'start_date', 'end_date', 'interest_rate', 'payment_frequency')
