SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows,
       min(run_date) AS oldest, max(run_date) AS newest,
       CAST(COUNT_IF(run_date > TIMESTAMP '2024-12-31 23:59:59') AS BIGINT) AS future_rows,
       CAST(date_trunc('month', run_date) AS DATE) < DATE '2023-12-01' AS dropped
FROM dq_results WHERE run_date IS NOT NULL
GROUP BY 1
