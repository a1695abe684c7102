SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM verify_jobs
WHERE lower(trim(status)) = 'done'
  AND finished_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
  AND total_count >= 100
  AND valid_count / total_count < 0.20
