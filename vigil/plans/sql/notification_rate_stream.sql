WITH rows AS (SELECT DISTINCT * FROM ses_notifications)
SELECT sender_id, CAST(received_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS notifications,
       CAST(COUNT_IF(coalesce(lower(notif_type) = 'delivery', false)) AS BIGINT) AS deliveries,
       CAST(COUNT_IF(coalesce(lower(notif_type) = 'bounce', false)) AS BIGINT) AS bounces,
       CAST(COUNT_IF(coalesce(lower(notif_type) = 'complaint', false)) AS BIGINT) AS complaints,
       round(100.0 * COUNT_IF(coalesce(lower(notif_type) = 'bounce', false)) / COUNT(*), 2) AS bounce_rate,
       round(100.0 * COUNT_IF(coalesce(lower(notif_type) = 'complaint', false)) / COUNT(*), 2) AS complaint_rate
FROM rows GROUP BY 1, 2
