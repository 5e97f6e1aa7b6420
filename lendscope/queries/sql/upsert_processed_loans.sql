WITH $final_book
SELECT $loan_columns, risk_score, risk_category, loan_duration_days, update_id FROM scored
