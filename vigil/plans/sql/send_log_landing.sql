SELECT DISTINCT id, sender_id, recipient, status, provider, error_msg, sent_at, inserted_at,
       CAST(date_trunc('month', sent_at) AS DATE) AS month
FROM send_log WHERE sent_at IS NOT NULL
