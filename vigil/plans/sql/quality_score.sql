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
