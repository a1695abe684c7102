WITH s AS (SELECT COUNT(*) AS n FROM send_log WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR),
t AS (SELECT COUNT(DISTINCT id) AS n FROM send_log WHERE sent_at >= TIMESTAMP '2024-12-31 23:59:59' - INTERVAL 24 HOUR)
SELECT CAST(s.n AS BIGINT) AS source_result, CAST(t.n AS BIGINT) AS target_result,
       CASE WHEN s.n = 0 AND t.n = 0 THEN 'Passed' WHEN s.n = 0 OR t.n = 0 THEN 'Failed'
            WHEN s.n <> t.n THEN 'Failed' ELSE 'Passed' END AS result_status,
       'source rows ' || s.n || ', target rows ' || t.n AS diff_detail
FROM s, t
