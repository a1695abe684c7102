SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue
WHERE ab_test AND NOT (ab_ratio BETWEEN 0 AND 100)
