SELECT rule_domain, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT_IF(result_status = 'Passed') AS BIGINT) AS passed,
       CAST(COUNT_IF(result_status <> 'Passed' AND coalesce(action, '') <> 'warn') AS BIGINT) AS failed,
       CAST(COUNT_IF(result_status <> 'Passed' AND action = 'warn') AS BIGINT) AS warned,
       CAST(COUNT_IF(result_status = 'Error') AS BIGINT) AS errors,
       round(100.0 * COUNT_IF(result_status = 'Passed') / COUNT(*), 1) AS pass_pct
FROM dq_results
WHERE run_date > TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
GROUP BY rule_domain
