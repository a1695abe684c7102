SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM suppression_list
WHERE CAST(created_at AS DATE) = CAST(TIMESTAMP '2024-12-31 23:59:59' AS DATE)
