SELECT *, 'warn' AS level FROM (
SELECT 'send_log' AS table_name, 'recipient' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(recipient)) / COUNT(*) END AS null_rate, CAST(0.001 AS DOUBLE) AS max_null_rate FROM send_log
UNION ALL
SELECT 'send_log' AS table_name, 'status' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(status)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM send_log
UNION ALL
SELECT 'send_log' AS table_name, 'sender_id' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(sender_id)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM send_log
UNION ALL
SELECT 'send_log' AS table_name, 'provider' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(provider)) / COUNT(*) END AS null_rate, CAST(0.05 AS DOUBLE) AS max_null_rate FROM send_log
UNION ALL
SELECT 'suppression_list' AS table_name, 'email' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(email)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM suppression_list
UNION ALL
SELECT 'suppression_list' AS table_name, 'reason' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(reason)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM suppression_list
UNION ALL
SELECT 'mail_senders' AS table_name, 'sender_mode' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(sender_mode)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM mail_senders
UNION ALL
SELECT 'mail_senders' AS table_name, 'daily_limit' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(daily_limit)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM mail_senders
UNION ALL
SELECT 'send_queue' AS table_name, 'status' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(status)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM send_queue
UNION ALL
SELECT 'send_queue' AS table_name, 'sent_count' AS column_name, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE (COUNT(*) - COUNT(sent_count)) / COUNT(*) END AS null_rate, CAST(0.0 AS DOUBLE) AS max_null_rate FROM send_queue
) r WHERE null_rate > max_null_rate
