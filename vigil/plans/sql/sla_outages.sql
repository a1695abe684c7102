WITH times AS (
    SELECT 1 AS product_id, 'SEND_LOG_DAILY' AS product_code, 24 AS sla, sent_at AS t FROM send_log
    UNION SELECT 2, 'SUPPRESSION_LIST', 1, created_at FROM suppression_list
    UNION SELECT 4, 'SEND_QUEUE', 6, created_at FROM send_queue
    UNION SELECT 6, 'SES_NOTIFICATIONS', 1, received_at FROM ses_notifications
), gaps AS (
    SELECT *, lead(t) OVER (PARTITION BY product_id ORDER BY t) AS next_update
    FROM times WHERE t <= TIMESTAMP '2024-12-31 23:59:59'
), delays AS (
    SELECT *, date_diff('microsecond', t, coalesce(next_update, TIMESTAMP '2024-12-31 23:59:59')) / 3.6e9 AS delay_hours FROM gaps
)
SELECT product_id, product_code, t AS last_update, next_update, delay_hours,
    CASE WHEN delay_hours > 4 * sla THEN 'critical' WHEN delay_hours > 2 * sla THEN 'high'
         WHEN delay_hours > 1.5 * sla THEN 'medium' ELSE 'low' END AS severity
FROM delays WHERE delay_hours > sla
