WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-02', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT CAST(run_date AS DATE) AS day,
         COUNT_IF(result_status = 'Passed') AS passed,
         COUNT_IF(result_status = 'Failed') AS failed,
         COUNT_IF(result_status = 'Error') AS errors
  FROM dq_results GROUP BY 1
)
SELECT d.day, CAST(coalesce(c.passed, 0) AS BIGINT) AS passed, CAST(coalesce(c.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(c.errors, 0) AS BIGINT) AS errors
FROM days d LEFT JOIN counts c ON c.day = d.day
