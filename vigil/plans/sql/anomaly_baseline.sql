WITH rules AS (
  SELECT id AS rule_id FROM dq_rules WHERE check_type = 'anomaly' AND active_flag
), cur AS (
  SELECT r.execution_id, r.rule_id, r.run_date, r.result_value,
         row_number() OVER (PARTITION BY r.rule_id ORDER BY r.run_date DESC, r.execution_id DESC) AS k
  FROM dq_results r JOIN rules USING (rule_id)
  WHERE CAST(r.run_date AS DATE) = DATE '2024-12-31' AND r.result_status <> 'Error'
), latest AS (SELECT * FROM cur WHERE k = 1),
hist AS (
  SELECT c.rule_id, h.result_value AS v,
         row_number() OVER (PARTITION BY c.rule_id ORDER BY h.run_date DESC, h.execution_id DESC) AS n
  FROM latest c JOIN dq_results h
    ON h.rule_id = c.rule_id AND h.result_status = 'Passed'
   AND h.run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY AND h.run_date < c.run_date
), vals AS (
  SELECT rule_id, v FROM hist WHERE n <= 100 AND v IS NOT NULL
  UNION ALL SELECT rule_id, result_value FROM latest
), agg AS (
  SELECT rule_id, COUNT(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx,
         list(v ORDER BY v) AS sorted
  FROM vals GROUP BY rule_id
)
SELECT rule_id, 30 AS window_days, CAST(n AS BIGINT) AS sample_count, mean AS mean_value,
       CASE WHEN n = 1 THEN 0.0 ELSE std END AS std_value, mn AS min_value, mx AS max_value,
       sorted[n // 4 + 1] AS p25, sorted[(3 * n) // 4 + 1] AS p75
FROM agg
