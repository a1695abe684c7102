SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM (SELECT lower(trim(email)) AS k FROM suppression_list GROUP BY 1 HAVING COUNT(*) > 1) d
