WITH w AS (
  SELECT * FROM verify_jobs
  WHERE lower(trim(status)) = 'done' AND finished_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY AND total_count >= 100
)
SELECT CASE WHEN COUNT(*) > 0 THEN 100.0 * SUM(valid_count) / SUM(total_count) END AS valid_rate,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CASE WHEN COUNT(*) > 0 THEN NOT (100.0 * SUM(valid_count) / SUM(total_count) BETWEEN 20 AND 100) END AS broken
FROM w
