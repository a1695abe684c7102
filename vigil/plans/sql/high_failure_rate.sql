SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM (
  SELECT sender_id
  FROM send_log
  WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
  GROUP BY sender_id
  HAVING COUNT(*) >= 10 AND COUNT_IF(lower(trim(status)) = 'failed') / COUNT(*) > 0.5
) g
