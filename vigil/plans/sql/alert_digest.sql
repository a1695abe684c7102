WITH routed AS (
  SELECT r.rule_domain, r.rule_id, r.run_date, r.execution_id,
         CASE WHEN r.result_status = 'Error' THEN 'warn'
              WHEN r.result_status = 'Failed' AND NOT coalesce(d.test_flag, false) THEN coalesce(r.action, 'fail')
         END AS channel
  FROM dq_results r LEFT JOIN dq_rules d ON d.id = r.rule_id
  WHERE CAST(r.run_date AS DATE) = DATE '2024-12-31'
), alerts AS (
  SELECT *, row_number() OVER (PARTITION BY rule_domain, channel ORDER BY rule_id, run_date, execution_id) AS n
  FROM routed WHERE channel IS NOT NULL
)
SELECT rule_domain, channel, CAST(COUNT(*) AS BIGINT) AS alerts,
       list(rule_id ORDER BY n) FILTER (WHERE n <= 20) AS rule_ids
FROM alerts
GROUP BY rule_domain, channel
