WITH s AS (
  SELECT status, provider FROM send_log WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
), p AS (
  SELECT provider FROM s WHERE provider IS NOT NULL
), n AS (
  SELECT notif_type FROM ses_notifications WHERE received_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
), v AS (
  SELECT * FROM verify_jobs
  WHERE lower(trim(status)) = 'done' AND finished_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
    AND total_count >= 100
), status_bands(value, lo, hi) AS (
  VALUES ('sent', 60.0, 98.0), ('failed', 1.0, 30.0), ('skipped', 1.0, 40.0)
), provider_bands(value, lo, hi) AS (
  VALUES ('smtp', 0.0, 100.0), ('ses', 0.0, 100.0), ('api', 0.0, 100.0)
), notification_bands(value, lo, hi) AS (
  VALUES ('Delivery', 70.0, 100.0), ('Bounce', 0.0, 10.0), ('Complaint', 0.0, 2.0)
), status_shares AS (
  SELECT lower(trim(status)) AS k, round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM s), 2) AS pct
  FROM s WHERE status IS NOT NULL GROUP BY 1
), provider_shares AS (
  SELECT lower(trim(provider)) AS k, round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM p), 2) AS pct
  FROM p GROUP BY 1
), notification_shares AS (
  SELECT lower(trim(notif_type)) AS k, round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM n), 2) AS pct
  FROM n WHERE notif_type IS NOT NULL GROUP BY 1
), verdicts AS (
  SELECT 'status_distribution' AS check_name, 'fail' AS action,
         CASE WHEN (SELECT COUNT(*) FROM s) > 0
              THEN COUNT_IF(NOT (coalesce(x.pct, 0.0) BETWEEN b.lo AND b.hi)) END AS broken
  FROM status_bands b LEFT JOIN status_shares x ON x.k = lower(trim(b.value))
  UNION ALL
  SELECT 'provider_distribution', 'warn',
         CASE WHEN (SELECT COUNT(*) FROM p) > 0
              THEN COUNT_IF(NOT (coalesce(x.pct, 0.0) BETWEEN b.lo AND b.hi)) END
  FROM provider_bands b LEFT JOIN provider_shares x ON x.k = lower(trim(b.value))
  UNION ALL
  SELECT 'notification_type_distribution', 'fail',
         CASE WHEN (SELECT COUNT(*) FROM n) > 0
              THEN COUNT_IF(NOT (coalesce(x.pct, 0.0) BETWEEN b.lo AND b.hi)) END
  FROM notification_bands b LEFT JOIN notification_shares x ON x.k = lower(trim(b.value))
  UNION ALL
  SELECT 'validity_distribution', 'warn',
         CASE WHEN COUNT(*) > 0
              THEN CASE WHEN 100.0 * SUM(valid_count) / SUM(total_count) BETWEEN 20 AND 100 THEN 0 ELSE 1 END END
  FROM v
)
SELECT check_name, CAST(broken AS DOUBLE) AS result_value,
       CASE WHEN broken IS NULL THEN 'Skipped' WHEN broken > 0 THEN 'Failed' ELSE 'Passed' END AS result_status,
       action
FROM verdicts
