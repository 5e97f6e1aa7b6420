WITH $book
SELECT * FROM book ORDER BY ALL NULLS LAST LIMIT 3
