WITH wq AS (
  WITH products(product_id, product_code, table_name, sla_hours, threshold) AS (VALUES
    (1, 'SEND_LOG_DAILY', 'send_log', 24, 95.0), (2, 'SUPPRESSION_LIST', 'suppression_list', 1, 99.0),
    (3, 'SENDERS_CONFIG', 'senders', NULL, 90.0), (4, 'SEND_QUEUE', 'send_queue', 6, 90.0),
    (5, 'EMAIL_VERIFY_JOBS', 'email_verify_jobs', NULL, 85.0), (6, 'SES_NOTIFICATIONS', 'ses_notifications', 1, 95.0)), scores AS (
    SELECT c.score_date, CAST(p.product_id AS INTEGER) AS product_id, p.product_code,
           CAST(c.pa + c.fa + c.wa + c.er AS BIGINT) AS total, CAST(c.pa AS BIGINT) AS passed,
           CAST(c.fa AS BIGINT) AS failed, CAST(c.wa AS BIGINT) AS warned, CAST(c.er AS BIGINT) AS errors,
           100.0 * c.pa / (c.pa + c.fa + c.wa + c.er) AS raw,
           round(100.0 * c.pa / (c.pa + c.fa + c.wa + c.er), 2) AS quality_score,
           round(100.0 * (c.pa + 0.5 * c.wa) / (c.pa + c.fa + c.wa + c.er), 2) AS weighted_score,
           CAST(p.threshold AS DOUBLE) AS threshold
    FROM (
      SELECT table_name, CAST(run_date AS DATE) AS score_date,
             COUNT_IF(result_status = 'Passed') AS pa,
             COUNT_IF(result_status = 'Failed' AND coalesce(action, 'fail') = 'fail') AS fa,
             COUNT_IF(result_status = 'Failed' AND action = 'warn') AS wa,
             COUNT_IF(result_status = 'Error') AS er
      FROM dq_results GROUP BY ALL
    ) c JOIN products p USING (table_name)
    WHERE c.pa + c.fa + c.wa + c.er > 0
  ), trends AS (
    SELECT s.*, CASE WHEN datediff('day', lag(score_date) OVER w, score_date) = 1 THEN lag(quality_score) OVER w END AS previous_score
    FROM scores s WINDOW w AS (PARTITION BY product_id ORDER BY score_date)
  ), labelled AS (
    SELECT *, quality_score - previous_score AS score_delta,
           CASE WHEN quality_score - previous_score >= 5 THEN 'improving'
                WHEN quality_score - previous_score <= -5 THEN 'degrading' ELSE 'stable' END AS trend
    FROM trends
  )
  SELECT product_id, product_code, avg(quality_score) AS avg_score, min(quality_score) AS min_score,
         arg_max(trend, score_date) AS latest_trend, CAST(COUNT_IF(raw < threshold) AS BIGINT) AS days_below,
         threshold
  FROM labelled WHERE score_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31'
  GROUP BY product_id, product_code, threshold
), ws AS (
  WITH products(product_id, product_code, table_name, sla_hours, threshold) AS (VALUES
    (1, 'SEND_LOG_DAILY', 'send_log', 24, 95.0), (2, 'SUPPRESSION_LIST', 'suppression_list', 1, 99.0),
    (3, 'SENDERS_CONFIG', 'senders', NULL, 90.0), (4, 'SEND_QUEUE', 'send_queue', 6, 90.0),
    (5, 'EMAIL_VERIFY_JOBS', 'email_verify_jobs', NULL, 85.0), (6, 'SES_NOTIFICATIONS', 'ses_notifications', 1, 95.0)), scores AS (
    SELECT c.score_date, CAST(p.product_id AS INTEGER) AS product_id, p.product_code,
           CAST(c.pa + c.fa + c.wa + c.er AS BIGINT) AS total, CAST(c.pa AS BIGINT) AS passed,
           CAST(c.fa AS BIGINT) AS failed, CAST(c.wa AS BIGINT) AS warned, CAST(c.er AS BIGINT) AS errors,
           100.0 * c.pa / (c.pa + c.fa + c.wa + c.er) AS raw,
           round(100.0 * c.pa / (c.pa + c.fa + c.wa + c.er), 2) AS quality_score,
           round(100.0 * (c.pa + 0.5 * c.wa) / (c.pa + c.fa + c.wa + c.er), 2) AS weighted_score,
           CAST(p.threshold AS DOUBLE) AS threshold
    FROM (
      SELECT table_name, CAST(run_date AS DATE) AS score_date,
             COUNT_IF(result_status = 'Passed') AS pa,
             COUNT_IF(result_status = 'Failed' AND coalesce(action, 'fail') = 'fail') AS fa,
             COUNT_IF(result_status = 'Failed' AND action = 'warn') AS wa,
             COUNT_IF(result_status = 'Error') AS er
      FROM dq_results GROUP BY ALL
    ) c JOIN products p USING (table_name)
    WHERE c.pa + c.fa + c.wa + c.er > 0
  ), fresh AS (
    SELECT 1 AS product_id, 'SEND_LOG_DAILY' AS product_code, 24 AS sla, (SELECT max(sent_at) FROM send_log) AS last_update
    UNION ALL SELECT 2, 'SUPPRESSION_LIST', 1, (SELECT max(created_at) FROM suppression_list)
    UNION ALL SELECT 4, 'SEND_QUEUE', 6, (SELECT max(created_at) FROM send_queue)
    UNION ALL SELECT 6, 'SES_NOTIFICATIONS', 1, (SELECT max(received_at) FROM ses_notifications)
  ), fresh2 AS (
    SELECT *, (epoch(TIMESTAMP '2024-12-31 23:59:59') - epoch(last_update)) / 3600.0 AS delay_hours FROM fresh
  ), fresh3 AS (
    SELECT CAST(product_id AS INTEGER) AS product_id, product_code, last_update, delay_hours,
           CASE WHEN last_update IS NULL THEN 'unknown' WHEN delay_hours > sla THEN 'violated' ELSE 'ok' END AS status,
           CASE WHEN last_update IS NULL OR delay_hours <= sla THEN NULL
                WHEN delay_hours > 4 * sla THEN 'critical' WHEN delay_hours > 2 * sla THEN 'high'
                WHEN delay_hours > 1.5 * sla THEN 'medium' ELSE 'low' END AS severity
    FROM fresh2
  ), all_violations AS (
    SELECT product_id, 'quality' AS violation_type, CASE WHEN g > 20 THEN 'critical' WHEN g > 10 THEN 'high' WHEN g > 5 THEN 'medium' ELSE 'low' END AS severity
    FROM (SELECT product_id, threshold - raw AS g FROM scores
          WHERE score_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31' AND raw < threshold) q
    UNION ALL SELECT product_id, 'freshness', severity FROM fresh3 WHERE status = 'violated'
  )
  SELECT product_id, violation_type, CAST(COUNT(*) AS BIGINT) AS violations,
         arg_min(severity, CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 ELSE 4 END)
           AS worst_severity,
         CAST(0 AS BIGINT) AS resolved
  FROM all_violations GROUP BY product_id, violation_type
), wd AS (
  WITH clocks AS (
    SELECT clock FROM generate_series(TIMESTAMP '2024-12-24 23:59:59', TIMESTAMP '2024-12-31 23:59:59',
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
  )
  SELECT rule_id, CAST(COUNT(*) AS BIGINT) AS events, max(drift_score) AS max_drift_score
  FROM drifts GROUP BY rule_id
), wn AS (
  WITH fb AS (
    SELECT *, row_number() OVER (
             PARTITION BY execution_id
             ORDER BY reviewed_at DESC NULLS LAST,
                      CASE WHEN was_true_anomaly THEN 0 WHEN NOT was_true_anomaly THEN 1 ELSE 2 END) AS r
    FROM anomaly_feedback
  ), labels AS (
    SELECT d.rule_id, coalesce(f.detected_at, d.run_date) AS detected_at, f.was_true_anomaly AS v
    FROM dq_results d LEFT JOIN fb f ON f.execution_id = d.execution_id AND f.r = 1
    WHERE d.check_type = 'anomaly' AND d.result_status = 'Failed'
  ), ran AS (
    SELECT DISTINCT r.rule_id, CAST(r.run_date AS DATE) AS day
    FROM dq_results r JOIN dq_rules q ON q.id = r.rule_id
    WHERE q.check_type = 'anomaly'
      AND CAST(r.run_date AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-31'
  ), counts AS (
    SELECT rule_id, CAST(detected_at AS DATE) AS day, COUNT_IF(v) AS tp, COUNT_IF(NOT v) AS fp
    FROM labels GROUP BY rule_id, CAST(detected_at AS DATE)
  ), kept AS (
    SELECT ran.rule_id, c.tp, c.fp
    FROM ran JOIN counts c ON c.rule_id = ran.rule_id AND c.day = ran.day
    WHERE c.tp + c.fp >= 10
  ), pooled AS (
    SELECT rule_id, COUNT(*) AS days, SUM(tp) AS tp, SUM(fp) AS fp FROM kept GROUP BY rule_id
  )
  SELECT rule_id, CAST(days AS BIGINT) AS days, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
         round(fp * 100.0 / (tp + fp), 2) AS fp_rate
  FROM pooled
  WHERE round(fp * 100.0 / (tp + fp), 2) > 30
), worst AS (
  SELECT product_code, avg_score FROM wq WHERE days_below > 0
  ORDER BY avg_score, product_code LIMIT 5
)
SELECT CAST((SELECT COUNT(*) FROM wq) AS BIGINT) AS products,
       CAST((SELECT COUNT_IF(days_below > 0) FROM wq) AS BIGINT) AS low_products,
       CAST((SELECT COUNT_IF(latest_trend = 'degrading') FROM wq) AS BIGINT) AS degrading_products,
       CAST((SELECT coalesce(SUM(violations), 0) FROM ws) AS BIGINT) AS violations,
       CAST((SELECT coalesce(SUM(events), 0) FROM wd) AS BIGINT) AS drifts,
       CAST((SELECT COUNT(*) FROM wn) AS BIGINT) AS noisy_rules,
       coalesce((SELECT list(product_code ORDER BY avg_score, product_code) FROM worst), []) AS worst_products
