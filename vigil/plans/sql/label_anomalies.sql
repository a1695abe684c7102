WITH fb AS (
  SELECT *, row_number() OVER (
           PARTITION BY execution_id
           ORDER BY reviewed_at DESC NULLS LAST,
                    CASE WHEN was_true_anomaly THEN 0 WHEN NOT was_true_anomaly THEN 1 ELSE 2 END) AS r
  FROM anomaly_feedback
)
SELECT d.execution_id, d.rule_id, coalesce(f.detected_at, d.run_date) AS detected_at,
       CASE WHEN f.was_true_anomaly THEN 'true' WHEN NOT f.was_true_anomaly THEN 'false' ELSE 'unreviewed' END AS label,
       d.result_value, d.z_score, d.baseline_mean, d.baseline_std
FROM dq_results d
LEFT JOIN fb f ON f.execution_id = d.execution_id AND f.r = 1
WHERE d.check_type = 'anomaly' AND d.result_status = 'Failed'
