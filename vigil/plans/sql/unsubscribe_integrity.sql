SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM unsubscribe_tokens t
WHERE t.used AND t.created_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 7 DAY
  AND NOT EXISTS (
    SELECT 1 FROM suppression_list s
    WHERE lower(trim(s.email)) = lower(trim(t.email)) AND lower(trim(s.reason)) = 'unsubscribe'
  )
