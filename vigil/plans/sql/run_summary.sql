WITH day AS (SELECT * FROM dq_results WHERE CAST(run_date AS DATE) = DATE '2024-12-31'),
per AS (
  SELECT rule_domain, CAST(COUNT(*) AS BIGINT) AS total,
         CAST(COUNT_IF(result_status = 'Passed') AS BIGINT) AS passed,
         CAST(COUNT_IF(result_status = 'Failed') AS BIGINT) AS failed,
         CAST(COUNT_IF(result_status = 'Error') AS BIGINT) AS errors,
         bool_or(result_status = 'Failed' AND coalesce(action, 'fail') = 'fail') AS own_failed
  FROM day GROUP BY rule_domain
), flags AS (
  SELECT *, own_failed OR coalesce((SELECT bool_or(own_failed) FROM per WHERE rule_domain = 'schema'), false) AS domain_failed
  FROM per
)
SELECT rule_domain, total, passed, failed, errors, domain_failed,
       CASE WHEN (SELECT bool_or(domain_failed) FROM flags) THEN 'FAIL' ELSE 'PASS' END AS overall_state
FROM flags
