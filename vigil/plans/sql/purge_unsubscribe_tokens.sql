SELECT * FROM unsubscribe_tokens
WHERE NOT coalesce(used = false AND expires_at < TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 30 DAY, false)
