list_filter([
    if(loan_id IS NULL, 'loan_id', NULL),
    if(customer_id IS NULL, 'customer_id', NULL),
    if(loan_amount IS NULL, 'loan_amount', NULL),
    if(interest_rate IS NULL, 'interest_rate', NULL),
    if(start_date IS NULL, 'start_date', NULL),
    if(end_date IS NULL, 'end_date', NULL),
    if(payment_frequency IS NULL, 'payment_frequency', NULL),
    if(loan_purpose IS NULL, 'loan_purpose', NULL),
    if(credit_score IS NULL, 'credit_score', NULL),
    if(debt_to_income_ratio IS NULL, 'debt_to_income_ratio', NULL),
    if(payment_history_score IS NULL, 'payment_history_score', NULL)
], lambda field: field IS NOT NULL)
