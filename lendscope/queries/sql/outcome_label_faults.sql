SELECT loan_id, observed_on, defaulted, concat_ws(',',
    if(count(loans.loan_id) = 0, 'unknown_loan', NULL),
    if(count(loans.loan_id) > 1, 'several_loan_rows', NULL),
    if(bool_and(observed_on < start_date), 'observed_before_start', NULL)
) AS faults
FROM loan_outcomes LEFT JOIN loans USING (loan_id)
GROUP BY ALL HAVING faults <> ''
