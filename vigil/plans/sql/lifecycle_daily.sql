WITH drifts AS (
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
), scores AS (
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
  )
  SELECT score_date, product_id, product_code, total, passed, failed, warned, errors, quality_score, weighted_score,
         threshold, raw < threshold AS is_below_threshold
  FROM scores WHERE score_date = DATE '2024-12-30'
), fresh AS (
  WITH fresh AS (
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
  )
  SELECT product_id, product_code, last_update, delay_hours, status, severity FROM fresh3
), counts AS (
  SELECT (SELECT COUNT(*) FROM drifts) AS drifts,
         (SELECT COUNT_IF(is_below_threshold) FROM scores) AS low_products,
         (SELECT COUNT_IF(status = 'violated') FROM fresh) AS stale_products
)
SELECT DATE '2024-12-31' AS health_date, CAST(drifts AS BIGINT) AS drifts,
       CAST(low_products AS BIGINT) AS low_products, CAST(stale_products AS BIGINT) AS stale_products,
       CASE WHEN drifts > 3 OR low_products > 2 THEN 'CRITICAL'
            WHEN drifts > 0 OR low_products > 0 OR stale_products > 0 THEN 'WARN'
            ELSE 'HEALTHY' END AS health
FROM counts
