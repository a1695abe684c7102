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
), violations AS (
  SELECT product_id, 'quality' AS violation_type, CASE WHEN g > 20 THEN 'critical' WHEN g > 10 THEN 'high' WHEN g > 5 THEN 'medium' ELSE 'low' END AS severity, 1 AS type_rank
  FROM (SELECT product_id, threshold - raw AS g FROM scores WHERE score_date = DATE '2024-12-30' AND raw < threshold) q
  UNION ALL
  SELECT product_id, 'freshness', severity, 0 FROM fresh3 WHERE status = 'violated'
)
SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
                                                      ELSE 4 END, type_rank, product_id) AS INTEGER) AS rank,
       product_id, violation_type, severity
FROM violations
