SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_queue
WHERE lower(trim(status)) = 'done' AND total_count > 0
  AND total_count <> sent_count + failed_count + skipped_count
