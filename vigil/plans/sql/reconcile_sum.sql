WITH jobs AS (SELECT * FROM send_queue WHERE lower(trim(status)) IN ('running', 'done')),
s AS (SELECT COUNT(*) AS n, coalesce(SUM(sent_count), 0) AS v FROM jobs),
t AS (SELECT COUNT(*) AS n, COUNT(*) AS v FROM send_queue_log
      WHERE lower(trim(status)) = 'sent' AND queue_id IN (SELECT id FROM jobs))
SELECT CAST(s.v AS DOUBLE) AS source_result, CAST(t.v AS DOUBLE) AS target_result,
       CASE WHEN s.n = 0 AND t.n = 0 THEN 'Passed' WHEN s.n = 0 OR t.n = 0 THEN 'Failed'
            WHEN abs(s.v - t.v) > 0.01 THEN 'Failed' ELSE 'Passed' END AS result_status
FROM s, t
