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
