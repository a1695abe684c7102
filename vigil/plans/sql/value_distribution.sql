WITH w AS (SELECT status FROM send_log WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR)
SELECT status AS value, CAST(COUNT(*) AS BIGINT) AS count,
       round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM w), 2) AS pct
FROM w GROUP BY status
