WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY run_date DESC, execution_id DESC) AS newest
  FROM dq_results
  WHERE run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY
)
SELECT rule_id,
       max(rule_domain) FILTER (WHERE newest = 1) AS rule_domain,
       max(rule_subdomain) FILTER (WHERE newest = 1) AS rule_subdomain,
       CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(COUNT_IF(result_status = 'Failed') AS BIGINT) AS failures,
       round(100.0 * COUNT_IF(result_status = 'Failed') / COUNT(*), 1) AS fail_pct
FROM w
GROUP BY rule_id
HAVING COUNT_IF(result_status = 'Failed') > 0
