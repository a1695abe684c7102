SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM ses_notifications
WHERE lower(trim(notif_type)) IN ('bounce', 'complaint')
  AND CAST(received_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
