SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM verify_jobs
WHERE total_count > 0 AND processed_count > total_count
