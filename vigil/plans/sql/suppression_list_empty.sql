SELECT CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS result_value
FROM suppression_list
