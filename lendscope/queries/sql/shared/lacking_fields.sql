list_filter([
    if(loan_id IS NULL, 'loan_id', NULL),
    if(customer_id IS NULL, 'customer_id', NULL),
    if(loan_amount IS NULL, 'loan_amount', NULL),
    if(start_date IS NULL, 'start_date', NULL),
    if(end_date IS NULL, 'end_date', NULL),
    if(interest_rate IS NULL, 'interest_rate', NULL),
    if(payment_frequency IS NULL, 'payment_frequency', NULL)
], lambda field: field IS NOT NULL)
