$book,
scored AS (SELECT *, $score_columns FROM book)
