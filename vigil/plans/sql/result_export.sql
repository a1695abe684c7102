SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT_IF(result_status = 'Passed') AS BIGINT) AS passed,
       CAST(COUNT_IF(result_status <> 'Passed') AS BIGINT) AS failed
FROM dq_results
WHERE run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY
