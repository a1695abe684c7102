SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM verify_jobs
WHERE lower(trim(status)) = 'running' AND started_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 12 HOUR
