SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue_log l
WHERE l.queue_id IS NULL OR NOT EXISTS (SELECT 1 FROM send_queue q WHERE q.id = l.queue_id)
