SELECT CAST(CASE WHEN MAX(sent_at) IS NULL OR MAX(sent_at) < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR THEN 1 ELSE 0 END AS DOUBLE)
       AS result_value
FROM send_log
