SELECT 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(id)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT id) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'sender_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(sender_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT sender_id) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(sender_id)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT sender_id) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'recipient' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(recipient) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT recipient) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(recipient)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT recipient) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'status' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT status) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(status)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT status) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'provider' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(provider) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT provider) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(provider)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT provider) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'error_msg' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(error_msg) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT error_msg) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(error_msg)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT error_msg) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'sent_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(sent_at) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT sent_at) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(sent_at)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT sent_at) / COUNT(*), 4) END AS distinct_rate FROM send_log
UNION ALL
SELECT 'inserted_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(inserted_at) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT inserted_at) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(inserted_at)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT inserted_at) / COUNT(*), 4) END AS distinct_rate FROM send_log
