SELECT r.execution_id, r.rule_id, r.result_status,
       CASE WHEN r.result_status = 'Error' THEN 'warn'
            WHEN r.result_status = 'Failed' AND NOT coalesce(d.test_flag, false) THEN coalesce(r.action, 'fail')
       END AS channel
FROM dq_results r
LEFT JOIN dq_rules d ON d.id = r.rule_id
WHERE CAST(r.run_date AS DATE) = DATE '2024-12-31'
