-- Unbroken series of bad runs per rule, from the number of good runs before each.
WITH runs AS (
  SELECT rule_id, execution_id, run_date, result_status,
         count(*) FILTER (WHERE result_status = 'Passed')
           OVER (PARTITION BY rule_id ORDER BY run_date, execution_id ROWS UNBOUNDED PRECEDING) AS goods
  FROM dq_results WHERE result_status <> 'Skipped'
),
recoveries AS (
  SELECT rule_id, goods - 1 AS goods, run_date AS resolved_at FROM runs WHERE result_status = 'Passed'
)
SELECT min_by(r.execution_id, (r.run_date, r.execution_id)) AS first_execution_id, r.rule_id,
       min(r.run_date) AS opened_at, max(r.run_date) AS last_bad_at, min(c.resolved_at) AS resolved_at,
       count(*) AS bad_runs, count(*) FILTER (WHERE r.result_status = 'Error') AS error_runs
FROM runs r LEFT JOIN recoveries c ON c.rule_id = r.rule_id AND c.goods = r.goods
WHERE r.result_status <> 'Passed'
GROUP BY r.rule_id, r.goods
