SELECT 'id' AS column_name, round(CAST(min(id) AS DOUBLE), 4) AS min_value, round(CAST(max(id) AS DOUBLE), 4) AS max_value, round(avg(id), 4) AS mean_value, round(stddev_pop(id), 4) AS std_value FROM send_log
UNION ALL
SELECT 'sender_id' AS column_name, round(CAST(min(sender_id) AS DOUBLE), 4) AS min_value, round(CAST(max(sender_id) AS DOUBLE), 4) AS max_value, round(avg(sender_id), 4) AS mean_value, round(stddev_pop(sender_id), 4) AS std_value FROM send_log
