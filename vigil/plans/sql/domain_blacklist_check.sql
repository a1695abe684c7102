SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_log s
JOIN blocked_domains b
  ON lower(trim(reverse(split_part(reverse(s.recipient), '@', 1)))) = lower(trim(b.domain))
WHERE lower(trim(s.status)) = 'sent'
  AND s.sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR
  AND strpos(s.recipient, '@') > 0
