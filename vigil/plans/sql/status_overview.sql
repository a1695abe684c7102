WITH w AS (SELECT * FROM dq_results WHERE run_date > TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR)
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT_IF(result_status = 'Passed') AS BIGINT) AS passed,
       CAST(COUNT_IF(result_status = 'Failed') AS BIGINT) AS failed,
       CAST(COUNT_IF(result_status = 'Failed' AND action = 'warn') AS BIGINT) AS warned,
       CAST(COUNT_IF(result_status = 'Error') AS BIGINT) AS errors,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(100.0 * COUNT_IF(result_status = 'Passed') / COUNT(*), 1) END AS pass_pct,
       CASE WHEN COUNT_IF(result_status = 'Failed' AND coalesce(action, 'fail') = 'fail') > 0 THEN 'FAIL'
            WHEN COUNT_IF(result_status = 'Failed' AND action = 'warn') > 0 THEN 'WARN' ELSE 'PASS' END AS overall
FROM w
