WITH $csv_records
SELECT $summary_columns, count(*) FILTER (len($lacking_fields) > 0) = 0 AS validation_status
FROM (SELECT *, $score_columns FROM csv_records)
