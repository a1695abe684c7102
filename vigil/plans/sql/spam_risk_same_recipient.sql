SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM (
  SELECT lower(trim(recipient)) AS k
  FROM send_log
  WHERE lower(trim(status)) = 'sent' AND sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 1 HOUR
  GROUP BY 1
  HAVING COUNT(*) > 10
) g
