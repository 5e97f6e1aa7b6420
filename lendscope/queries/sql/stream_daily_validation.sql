WITH $feed
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, sum(n_deliveries)::BIGINT AS n_received,
    count(*) AS n_changes, count(*) FILTER (change_type = 'delete') AS n_deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 24 * 3600 * 1e6) AS n_late,
    count(*) FILTER (change_type <> 'delete' AND len($lacking_fields) > 0) AS n_incomplete,
    n_incomplete = 0 AS validation_status
FROM feed JOIN (SELECT update_id, count(*) AS n_deliveries FROM loan_updates GROUP BY update_id) USING (update_id)
GROUP BY change_day
