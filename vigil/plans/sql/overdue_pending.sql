SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue
WHERE lower(trim(status)) = 'pending' AND next_run_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 MINUTE
