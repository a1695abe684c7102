SELECT * FROM ses_notifications
WHERE NOT coalesce(received_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 90 DAY, false)
