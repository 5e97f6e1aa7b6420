loan_id, customer_id, loan_amount, interest_rate, start_date, end_date, payment_frequency, loan_purpose,
credit_score, debt_to_income_ratio, payment_history_score
