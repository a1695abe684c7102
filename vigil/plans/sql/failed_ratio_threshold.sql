WITH w AS (
  SELECT COUNT(*) AS n, COUNT_IF(lower(trim(status)) = 'failed') AS f
  FROM send_log
  WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
)
SELECT CAST(CASE WHEN n >= 10 AND round(100.0 * f / n, 2) > 30 THEN round(100.0 * f / n, 2) ELSE 0 END AS DOUBLE)
       AS result_value
FROM w
