WITH fb AS (
  SELECT *, row_number() OVER (
           PARTITION BY execution_id
           ORDER BY reviewed_at DESC NULLS LAST,
                    CASE WHEN was_true_anomaly THEN 0 WHEN NOT was_true_anomaly THEN 1 ELSE 2 END) AS r
  FROM anomaly_feedback
), labels AS (
  SELECT d.rule_id, coalesce(f.detected_at, d.run_date) AS detected_at, f.was_true_anomaly AS v
  FROM dq_results d LEFT JOIN fb f ON f.execution_id = d.execution_id AND f.r = 1
  WHERE d.check_type = 'anomaly' AND d.result_status = 'Failed'
), ran AS (
  SELECT DISTINCT r.rule_id, CAST(r.run_date AS DATE) AS day
  FROM dq_results r JOIN dq_rules q ON q.id = r.rule_id
  WHERE q.check_type = 'anomaly'
    AND CAST(r.run_date AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-31'
), counts AS (
  SELECT rule_id, CAST(detected_at AS DATE) AS day, COUNT_IF(v) AS tp, COUNT_IF(NOT v) AS fp
  FROM labels GROUP BY rule_id, CAST(detected_at AS DATE)
), kept AS (
  SELECT ran.rule_id, c.tp, c.fp
  FROM ran JOIN counts c ON c.rule_id = ran.rule_id AND c.day = ran.day
  WHERE c.tp + c.fp >= 10
), pooled AS (
  SELECT rule_id, COUNT(*) AS days, SUM(tp) AS tp, SUM(fp) AS fp FROM kept GROUP BY rule_id
)
SELECT rule_id, CAST(days AS BIGINT) AS days, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       round(fp * 100.0 / (tp + fp), 2) AS fp_rate
FROM pooled
WHERE round(fp * 100.0 / (tp + fp), 2) > 30
