SELECT 'sent_at' AS column_name, min(sent_at) AS min_date, max(sent_at) AS max_date, CAST(date_diff('day', CAST(min(sent_at) AS DATE), CAST(max(sent_at) AS DATE)) AS INTEGER) AS date_range_days FROM send_log
UNION ALL
SELECT 'inserted_at' AS column_name, min(inserted_at) AS min_date, max(inserted_at) AS max_date, CAST(date_diff('day', CAST(min(inserted_at) AS DATE), CAST(max(inserted_at) AS DATE)) AS INTEGER) AS date_range_days FROM send_log
