WITH $feed,
inserts AS (SELECT * FROM feed WHERE change_type = 'insert'),
judged AS (
    SELECT loan_id, change_type, received_at < changed_at AS came_early,
        EXISTS (FROM loans WHERE loans.loan_id = feed.loan_id) AS in_book,
        (SELECT count(*) FROM inserts WHERE inserts.loan_id = feed.loan_id) AS n_inserts,
        EXISTS (
            FROM inserts WHERE inserts.loan_id = feed.loan_id
                AND (inserts.changed_at, inserts.update_id) <= (feed.changed_at, feed.update_id)
        ) AS inserted,
        EXISTS (
            FROM feed AS other
            WHERE other.loan_id = feed.loan_id AND other.change_type = 'delete'
                AND (other.changed_at, other.update_id) < (feed.changed_at, feed.update_id)
        ) AS deleted
    FROM feed WHERE loan_id IS NOT NULL
)
SELECT loan_id, concat_ws(',',
    if(bool_or(NOT in_book AND n_inserts = 0), 'never_inserted', NULL),
    if(bool_or(n_inserts + in_book::INTEGER > 1), 'inserted_again', NULL),
    if(bool_or(NOT in_book AND n_inserts > 0 AND NOT inserted), 'changed_before_insert', NULL),
    if(bool_or(deleted AND change_type <> 'delete'), 'changed_after_delete', NULL),
    if(bool_or(came_early), 'received_before_made', NULL)
) AS faults
FROM judged GROUP BY loan_id HAVING faults <> ''
