WITH rules AS (
  SELECT id AS rule_id, coalesce(anomaly_threshold, 3.0) AS threshold
  FROM dq_rules WHERE check_type = 'anomaly' AND active_flag
), cur AS (
  SELECT r.execution_id, r.rule_id, r.run_date, r.result_value, rules.threshold
  FROM dq_results r JOIN rules USING (rule_id)
  WHERE CAST(r.run_date AS DATE) = DATE '2024-12-31' AND r.result_status <> 'Error'
), hist AS (
  SELECT c.execution_id, h.result_value AS v,
         row_number() OVER (PARTITION BY c.execution_id ORDER BY h.run_date DESC, h.execution_id DESC) AS n
  FROM cur c JOIN dq_results h
    ON h.rule_id = c.rule_id AND h.result_status = 'Passed'
   AND h.run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY AND h.run_date < c.run_date
), stats AS (
  SELECT execution_id, COUNT(v) AS n, avg(v) AS mean, stddev_samp(v) AS std
  FROM hist WHERE n <= 100 GROUP BY execution_id
), joined AS (
  SELECT c.*, coalesce(s.n, 0) AS n, s.mean, s.std FROM cur c LEFT JOIN stats s USING (execution_id)
)
SELECT execution_id, rule_id, result_value, CAST(n AS BIGINT) AS sample_count,
       CASE WHEN n >= 7 THEN mean END AS baseline_mean,
       CASE WHEN n >= 7 THEN std END AS baseline_std,
       CASE WHEN n < 7 THEN NULL WHEN std = 0 THEN 0.0 ELSE (result_value - mean) / std END AS z_score,
       CASE WHEN n >= 7 AND std <> 0 AND abs((result_value - mean) / std) > threshold THEN 'Failed' ELSE 'Passed' END
         AS anomaly_status
FROM joined
