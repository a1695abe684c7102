WITH clocks AS (
  SELECT clock FROM generate_series(TIMESTAMP '2024-12-01 23:59:59', TIMESTAMP '2024-12-31 23:59:59',
                                    INTERVAL 1 DAY) AS g(clock)
), rules AS (
  SELECT id AS rule_id FROM dq_rules WHERE check_type = 'anomaly' AND active_flag
), cur AS (
  SELECT k.clock, r.execution_id, r.rule_id, r.run_date, r.result_value,
         row_number() OVER (PARTITION BY k.clock, r.rule_id ORDER BY r.run_date DESC, r.execution_id DESC) AS k
  FROM clocks k
  JOIN dq_results r ON CAST(r.run_date AS DATE) = CAST(k.clock - INTERVAL 1 DAY AS DATE)
  JOIN rules ON rules.rule_id = r.rule_id
  WHERE r.result_status <> 'Error'
), latest AS (SELECT * FROM cur WHERE k = 1),
hist AS (
  SELECT c.clock, c.rule_id, h.result_value AS v,
         row_number() OVER (PARTITION BY c.clock, c.rule_id ORDER BY h.run_date DESC, h.execution_id DESC) AS n
  FROM latest c JOIN dq_results h
    ON h.rule_id = c.rule_id AND h.result_status = 'Passed'
   AND h.run_date >= c.clock - INTERVAL 1 DAY - INTERVAL 30 DAY AND h.run_date < c.run_date
), vals AS (
  SELECT clock, rule_id, v FROM hist WHERE n <= 100 AND v IS NOT NULL
  UNION ALL SELECT clock, rule_id, result_value FROM latest
), stored AS (
  SELECT clock, rule_id, COUNT(*) AS n, avg(v) AS mean,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS std
  FROM vals GROUP BY clock, rule_id
), recent AS (
  SELECT k.clock, r.rule_id, avg(r.result_value) AS recent_mean, COUNT(*) AS recent_count
  FROM clocks k
  JOIN dq_results r ON r.run_date >= k.clock - INTERVAL 7 DAY AND r.run_date <= k.clock
  JOIN rules ON rules.rule_id = r.rule_id
  WHERE r.result_status = 'Passed' AND r.result_value IS NOT NULL
  GROUP BY k.clock, r.rule_id
  HAVING COUNT(*) >= 3
), drifts AS (
  SELECT r.clock, r.rule_id, abs(r.recent_mean - s.mean) / s.std AS drift_score
  FROM recent r JOIN stored s ON s.clock = r.clock AND s.rule_id = r.rule_id
  WHERE s.mean IS NOT NULL AND s.std IS NOT NULL AND s.std <> 0
    AND abs(r.recent_mean - s.mean) / s.std > 2
), fb AS (
  SELECT *, row_number() OVER (
           PARTITION BY execution_id
           ORDER BY reviewed_at DESC NULLS LAST,
                    CASE WHEN was_true_anomaly THEN 0 WHEN NOT was_true_anomaly THEN 1 ELSE 2 END) AS r
  FROM anomaly_feedback
), labels AS (
  SELECT d.rule_id, CAST(coalesce(f.detected_at, d.run_date) AS DATE) AS day, f.was_true_anomaly AS v
  FROM dq_results d LEFT JOIN fb f ON f.execution_id = d.execution_id AND f.r = 1
  WHERE d.check_type = 'anomaly' AND d.result_status = 'Failed'
), lab AS (
  SELECT rule_id, day, COUNT_IF(v) AS tp, COUNT_IF(NOT v) AS fp FROM labels GROUP BY rule_id, day
), ran AS (
  SELECT r.rule_id, CAST(r.run_date AS DATE) AS day, COUNT_IF(r.result_status = 'Failed') AS detected
  FROM dq_results r JOIN dq_rules q ON q.id = r.rule_id
  WHERE q.check_type = 'anomaly'
    AND CAST(r.run_date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY r.rule_id, CAST(r.run_date AS DATE)
), perf AS (
  SELECT ran.rule_id, ran.day, ran.detected,
         coalesce(lab.tp, 0) AS tp, coalesce(lab.fp, 0) AS fp,
         EXISTS (SELECT 1 FROM drifts x WHERE x.rule_id = ran.rule_id AND CAST(x.clock AS DATE) = ran.day) AS drift
  FROM ran LEFT JOIN lab ON lab.rule_id = ran.rule_id AND lab.day = ran.day
)
SELECT rule_id, CAST(COUNT(*) AS BIGINT) AS days, CAST(SUM(detected) AS BIGINT) AS detections,
       CAST(SUM(tp) AS BIGINT) AS true_positives, CAST(SUM(fp) AS BIGINT) AS false_positives,
       CAST(COUNT_IF(drift) AS BIGINT) AS drift_days,
       avg(CASE WHEN tp + fp >= 10 THEN tp / (tp + fp) END) AS avg_precision
FROM perf GROUP BY rule_id
