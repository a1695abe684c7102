SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_log
WHERE recipient IS NULL OR status IS NULL OR sender_id IS NULL
