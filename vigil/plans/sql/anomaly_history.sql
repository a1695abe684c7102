SELECT execution_id, rule_id, run_date, result_value, z_score,
       CASE WHEN abs(z_score) > 3 THEN 'fail' WHEN abs(z_score) > 2 THEN 'warn' ELSE 'pass' END AS band
FROM dq_results
WHERE check_type = 'anomaly' AND z_score IS NOT NULL
ORDER BY run_date DESC, execution_id DESC
LIMIT 50
