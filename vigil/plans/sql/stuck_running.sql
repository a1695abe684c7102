SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue
WHERE lower(trim(status)) = 'running' AND started_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 6 HOUR
  AND (total_count = 0 OR current_offset < total_count)
