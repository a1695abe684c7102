WITH rules AS (
  SELECT id AS rule_id FROM dq_rules WHERE check_type = 'anomaly' AND active_flag
), cur AS (
  SELECT r.execution_id, r.rule_id, r.run_date, r.result_value,
         row_number() OVER (PARTITION BY r.rule_id ORDER BY r.run_date DESC, r.execution_id DESC) AS k
  FROM dq_results r JOIN rules USING (rule_id)
  WHERE CAST(r.run_date AS DATE) = DATE '2024-12-30' AND r.result_status <> 'Error'
), latest AS (SELECT * FROM cur WHERE k = 1),
hist AS (
  SELECT c.rule_id, h.result_value AS v,
         row_number() OVER (PARTITION BY c.rule_id ORDER BY h.run_date DESC, h.execution_id DESC) AS n
  FROM latest c JOIN dq_results h
    ON h.rule_id = c.rule_id AND h.result_status = 'Passed'
   AND h.run_date >= TIMESTAMP '2024-12-30 23:59:59' - INTERVAL 30 DAY AND h.run_date < c.run_date
), vals AS (
  SELECT rule_id, v FROM hist WHERE n <= 100 AND v IS NOT NULL
  UNION ALL SELECT rule_id, result_value FROM latest
), stored AS (
  SELECT rule_id, COUNT(*) AS n, avg(v) AS mean,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS std
  FROM vals GROUP BY rule_id
), recent AS (
  SELECT r.rule_id, avg(r.result_value) AS recent_mean, COUNT(*) AS recent_count
  FROM dq_results r JOIN rules USING (rule_id)
  WHERE r.result_status = 'Passed' AND r.result_value IS NOT NULL
    AND r.run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
    AND r.run_date <= TIMESTAMP '2024-12-31 23:59:59'
  GROUP BY r.rule_id
  HAVING COUNT(*) >= 3
)
SELECT r.rule_id, r.recent_mean, CAST(r.recent_count AS BIGINT) AS recent_count,
       s.mean AS old_mean, s.std AS old_std, CAST(s.n AS BIGINT) AS old_sample_count,
       abs(r.recent_mean - s.mean) / s.std AS drift_score
FROM recent r JOIN stored s USING (rule_id)
WHERE s.mean IS NOT NULL AND s.std IS NOT NULL AND s.std <> 0
  AND abs(r.recent_mean - s.mean) / s.std > 2
