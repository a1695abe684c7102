WITH w AS (SELECT status FROM send_log WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR),
bands(value, min_pct, max_pct) AS (VALUES ('sent', 60.0, 98.0), ('failed', 1.0, 30.0), ('skipped', 1.0, 40.0)),
shares AS (
  SELECT lower(trim(status)) AS k, round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM w), 2) AS pct
  FROM w WHERE status IS NOT NULL GROUP BY 1
), judged AS (
  SELECT b.value, coalesce(s.pct, 0.0) AS pct, b.min_pct, b.max_pct,
         NOT (coalesce(s.pct, 0.0) BETWEEN b.min_pct AND b.max_pct) AS broken
  FROM bands b LEFT JOIN shares s ON s.k = lower(trim(b.value))
  WHERE (SELECT COUNT(*) FROM w) > 0
)
SELECT *, CAST((SELECT COUNT_IF(broken) FROM judged) AS BIGINT) AS broken_bands FROM judged
