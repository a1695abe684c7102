WITH newest AS (
  SELECT * FROM dq_results WHERE CAST(run_date AS DATE) = DATE '2024-12-31'
  ORDER BY run_date DESC, execution_id DESC LIMIT 200
)
SELECT CAST(row_number() OVER (ORDER BY CASE result_status WHEN 'Error' THEN 0 WHEN 'Failed' THEN 1
                                      WHEN 'Passed' THEN 2 WHEN 'Skipped' THEN 3 ELSE 4 END,
                               run_date DESC, execution_id) AS INTEGER) AS rank,
       execution_id, rule_id, rule_domain, result_status, result_value, run_date
FROM newest
