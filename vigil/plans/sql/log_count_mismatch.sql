SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue q
LEFT JOIN (
  SELECT queue_id, COUNT(*) AS k FROM send_queue_log WHERE lower(trim(status)) = 'sent' GROUP BY queue_id
) l ON q.id = l.queue_id
WHERE lower(trim(q.status)) IN ('running', 'done')
  AND abs(q.sent_count - coalesce(l.k, 0)) > 5
