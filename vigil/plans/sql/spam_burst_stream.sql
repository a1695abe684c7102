WITH rows AS (SELECT DISTINCT * FROM send_log
              WHERE lower(trim(status)) = 'sent' AND recipient IS NOT NULL AND sent_at IS NOT NULL)
SELECT lower(trim(recipient)) AS recipient_key, date_trunc('hour', sent_at) AS hour, CAST(COUNT(*) AS BIGINT) AS sends
FROM rows GROUP BY 1, 2 HAVING COUNT(*) > 10
