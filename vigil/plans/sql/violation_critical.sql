SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_log s
JOIN suppression_list p ON lower(trim(s.recipient)) = lower(trim(p.email))
WHERE lower(trim(s.status)) = 'sent' AND s.sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
