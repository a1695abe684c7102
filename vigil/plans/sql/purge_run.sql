SELECT 'purge_unsubscribe_tokens' AS operation_type, 'unsubscribe_tokens' AS target_table,
       CAST(COUNT_IF(coalesce(used = false AND expires_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY, false)) AS BIGINT) AS rows_affected,
       'Success' AS result_status
FROM unsubscribe_tokens
UNION ALL
SELECT 'purge_notifications', 'ses_notifications',
       CAST(COUNT_IF(coalesce(received_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 90 DAY, false)) AS BIGINT), 'Success'
FROM ses_notifications
