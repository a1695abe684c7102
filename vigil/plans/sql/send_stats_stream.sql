WITH rows AS (SELECT DISTINCT * FROM send_log WHERE sent_at IS NOT NULL)
SELECT sender_id, date_trunc('hour', sent_at) AS hour, CAST(COUNT(*) AS BIGINT) AS sends,
       CAST(COUNT_IF(coalesce(lower(trim(status)) = 'sent', false)) AS BIGINT) AS sent,
       CAST(COUNT_IF(coalesce(lower(trim(status)) = 'failed', false)) AS BIGINT) AS failed,
       CAST(COUNT_IF(coalesce(lower(trim(status)) = 'skipped', false)) AS BIGINT) AS skipped,
       CAST(COUNT_IF(status IS NULL OR lower(trim(status)) NOT IN ('sent', 'failed', 'skipped')) AS BIGINT) AS other
FROM rows GROUP BY 1, 2
