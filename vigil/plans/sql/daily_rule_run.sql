WITH measured AS (
  SELECT 'ab_ratio_invalid' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue
    WHERE ab_test AND NOT (ab_ratio BETWEEN 0 AND 100)
  ) AS q) AS v
  UNION ALL
  SELECT 'count_inconsistency' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue
    WHERE lower(trim(status)) = 'done' AND total_count > 0
      AND total_count <> sent_count + failed_count + skipped_count
  ) AS q) AS v
  UNION ALL
  SELECT 'daily_growth_anomaly' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM suppression_list
    WHERE CAST(created_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
  ) AS q) AS v
  UNION ALL
  SELECT 'daily_volume' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log
    WHERE CAST(sent_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
  ) AS q) AS v
  UNION ALL
  SELECT 'domain_blacklist_check' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log s
    JOIN blocked_domains b
      ON lower(trim(reverse(split_part(reverse(s.recipient), '@', 1)))) = lower(trim(b.domain))
    WHERE lower(trim(s.status)) = 'sent'
      AND s.sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
      AND strpos(s.recipient, '@') > 0
  ) AS q) AS v
  UNION ALL
  SELECT 'duplicate_suppression_email' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM (SELECT lower(trim(email)) AS k FROM suppression_list GROUP BY 1 HAVING COUNT(*) > 1) d
  ) AS q) AS v
  UNION ALL
  SELECT 'failed_ratio_anomaly' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log
    WHERE lower(trim(status)) = 'failed' AND CAST(sent_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
  ) AS q) AS v
  UNION ALL
  SELECT 'failed_ratio_threshold' AS rule_name, (SELECT result_value FROM (
    WITH w AS (
      SELECT COUNT(*) AS n, COUNT_IF(lower(trim(status)) = 'failed') AS f
      FROM send_log
      WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
    )
    SELECT CAST(CASE WHEN n >= 10 AND round(100.0 * f / n, 2) > 30 THEN round(100.0 * f / n, 2) ELSE 0 END AS DOUBLE)
           AS result_value
    FROM w
  ) AS q) AS v
  UNION ALL
  SELECT 'freshness' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(CASE WHEN MAX(sent_at) IS NULL OR MAX(sent_at) < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR THEN 1 ELSE 0 END AS DOUBLE)
           AS result_value
    FROM send_log
  ) AS q) AS v
  UNION ALL
  SELECT 'high_failure_rate' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM (
      SELECT sender_id
      FROM send_log
      WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
      GROUP BY sender_id
      HAVING COUNT(*) >= 10 AND COUNT_IF(lower(trim(status)) = 'failed') / COUNT(*) > 0.5
    ) g
  ) AS q) AS v
  UNION ALL
  SELECT 'log_count_mismatch' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue q
    LEFT JOIN (
      SELECT queue_id, COUNT(*) AS k FROM send_queue_log WHERE lower(trim(status)) = 'sent' GROUP BY queue_id
    ) l ON q.id = l.queue_id
    WHERE lower(trim(q.status)) IN ('running', 'done')
      AND abs(q.sent_count - coalesce(l.k, 0)) > 5
  ) AS q) AS v
  UNION ALL
  SELECT 'low_valid_rate' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM verify_jobs
    WHERE lower(trim(status)) = 'done'
      AND finished_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
      AND total_count >= 100
      AND valid_count / total_count < 0.20
  ) AS q) AS v
  UNION ALL
  SELECT 'no_active_sender' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(CASE WHEN COUNT_IF(is_active) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS result_value
    FROM mail_senders
  ) AS q) AS v
  UNION ALL
  SELECT 'null_critical_fields' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log
    WHERE recipient IS NULL OR status IS NULL OR sender_id IS NULL
  ) AS q) AS v
  UNION ALL
  SELECT 'overdue_pending' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue
    WHERE lower(trim(status)) = 'pending' AND next_run_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 MINUTE
  ) AS q) AS v
  UNION ALL
  SELECT 'processed_exceeds_total' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM verify_jobs
    WHERE total_count > 0 AND processed_count > total_count
  ) AS q) AS v
  UNION ALL
  SELECT 'queue_log_orphan_queue' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue_log l
    WHERE l.queue_id IS NULL OR NOT EXISTS (SELECT 1 FROM send_queue q WHERE q.id = l.queue_id)
  ) AS q) AS v
  UNION ALL
  SELECT 'send_log_orphan_sender' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log s
    WHERE s.sender_id IS NULL OR NOT EXISTS (SELECT 1 FROM mail_senders m WHERE m.id = s.sender_id)
  ) AS q) AS v
  UNION ALL
  SELECT 'ses_incomplete_config' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM mail_senders
    WHERE is_active AND lower(trim(sender_mode)) = 'ses'
      AND (aws_access_key IS NULL OR aws_secret_key IS NULL OR aws_region IS NULL)
  ) AS q) AS v
  UNION ALL
  SELECT 'ses_notification_volume' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM ses_notifications
    WHERE lower(trim(notif_type)) IN ('bounce', 'complaint')
      AND CAST(received_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
  ) AS q) AS v
  UNION ALL
  SELECT 'ses_orphan_sender' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM ses_notifications n
    WHERE n.sender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mail_senders m WHERE m.id = n.sender_id)
  ) AS q) AS v
  UNION ALL
  SELECT 'smtp_incomplete_config' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM mail_senders
    WHERE is_active AND lower(trim(sender_mode)) = 'smtp'
      AND (smtp_server IS NULL OR smtp_port IS NULL OR username IS NULL OR password IS NULL)
  ) AS q) AS v
  UNION ALL
  SELECT 'spam_risk_same_recipient' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM (
      SELECT lower(trim(recipient)) AS k
      FROM send_log
      WHERE lower(trim(status)) = 'sent' AND sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 1 HOUR
      GROUP BY 1
      HAVING COUNT(*) > 10
    ) g
  ) AS q) AS v
  UNION ALL
  SELECT 'stuck_jobs' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM verify_jobs
    WHERE lower(trim(status)) = 'running' AND started_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 12 HOUR
  ) AS q) AS v
  UNION ALL
  SELECT 'stuck_running' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_queue
    WHERE lower(trim(status)) = 'running' AND started_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 6 HOUR
      AND (total_count = 0 OR current_offset < total_count)
  ) AS q) AS v
  UNION ALL
  SELECT 'suppression_list_empty' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS result_value
    FROM suppression_list
  ) AS q) AS v
  UNION ALL
  SELECT 'unsubscribe_integrity' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM unsubscribe_tokens t
    WHERE t.used AND t.created_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
      AND NOT EXISTS (
        SELECT 1 FROM suppression_list s
        WHERE lower(trim(s.email)) = lower(trim(t.email)) AND lower(trim(s.reason)) = 'unsubscribe'
      )
  ) AS q) AS v
  UNION ALL
  SELECT 'violation_critical' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM send_log s
    JOIN suppression_list p ON lower(trim(s.recipient)) = lower(trim(p.email))
    WHERE lower(trim(s.status)) = 'sent' AND s.sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
  ) AS q) AS v
  UNION ALL
  SELECT 'warmup_without_daily_limit' AS rule_name, (SELECT result_value FROM (
    SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
    FROM mail_senders
    WHERE is_active AND warmup_enabled AND daily_limit = 0
  ) AS q) AS v
), scope AS (
  SELECT r.id AS rule_id, r.rule_name, r.rule_domain, r.check_type, r.action, r.test_flag,
         coalesce(r.anomaly_threshold, 3.0) AS threshold, m.v AS result_value
  FROM dq_rules r JOIN measured m ON m.rule_name = r.rule_name
  WHERE r.id BETWEEN 1 AND 35 AND r.active_flag
), hist AS (
  SELECT s.rule_id, h.result_value AS hv,
         row_number() OVER (PARTITION BY s.rule_id ORDER BY h.run_date DESC, h.execution_id DESC) AS n
  FROM scope s JOIN dq_results h
    ON h.rule_id = s.rule_id AND h.result_status = 'Passed'
   AND h.run_date >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY
   AND h.run_date < TIMESTAMP '2024-12-31 23:59:59'
   AND (h.run_id IS NULL OR h.run_id <> 'scheduled__2024-12-31T23:59:59')
  WHERE s.check_type = 'anomaly'
), stats AS (
  SELECT rule_id, COUNT(hv) AS n, avg(hv) AS mean, stddev_samp(hv) AS std
  FROM hist WHERE n <= 100 GROUP BY rule_id
), judged AS (
  SELECT s.*, coalesce(t.n, 0) AS n, t.mean, t.std,
         CASE WHEN s.result_value IS NULL THEN 'Error'
              WHEN s.check_type = 'anomaly' THEN
                CASE WHEN coalesce(t.n, 0) >= 7 AND t.std <> 0
                          AND abs((s.result_value - t.mean) / t.std) > s.threshold THEN 'Failed' ELSE 'Passed' END
              WHEN s.result_value > 0 THEN 'Failed' ELSE 'Passed' END AS result_status
  FROM scope s LEFT JOIN stats t ON t.rule_id = s.rule_id
), routed AS (
  SELECT *,
         CASE WHEN result_status = 'Error' THEN 'warn'
              WHEN result_status = 'Failed' AND NOT coalesce(test_flag, false) THEN coalesce(action, 'fail')
         END AS channel
  FROM judged
)
SELECT rule_id, rule_name, rule_domain, coalesce(result_value, -1.0) AS result_value, result_status, channel,
       CASE WHEN check_type = 'anomaly' AND n >= 7 THEN mean END AS baseline_mean,
       CASE WHEN check_type = 'anomaly' AND n >= 7 THEN std END AS baseline_std,
       CASE WHEN check_type <> 'anomaly' OR n < 7 THEN NULL WHEN std = 0 THEN 0.0
            ELSE (result_value - mean) / std END AS z_score,
       coalesce((SELECT bool_or(channel = 'fail') FROM routed), false) AS run_failed
FROM routed
