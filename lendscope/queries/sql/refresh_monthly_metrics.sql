WITH $final_book, $months
SELECT * FROM months
