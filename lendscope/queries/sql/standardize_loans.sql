WITH $book, unstandardized AS (FROM book)
FROM ($standardized)
