WITH s AS (SELECT CAST(COUNT(*) AS DOUBLE) AS v FROM send_log
           WHERE lower(trim(provider)) = 'ses' AND lower(trim(status)) = 'sent'
             AND CAST(sent_at AS DATE) = DATE '2024-12-31'),
t AS (SELECT CAST(COUNT(*) AS DOUBLE) AS v FROM ses_notifications
      WHERE lower(notif_type) = 'delivery' AND CAST(received_at AS DATE) = DATE '2024-12-31')
SELECT s.v AS source_result, t.v AS target_result,
       CASE WHEN t.v <> 0 THEN abs(s.v - t.v) / abs(t.v) * 100 END AS diff_pct,
       CASE WHEN t.v = 0 THEN (CASE WHEN s.v = 0 THEN 'Passed' ELSE 'Failed' END)
            WHEN abs(s.v - t.v) / abs(t.v) * 100 > 0 THEN 'Failed' ELSE 'Passed' END AS result_status
FROM s, t
