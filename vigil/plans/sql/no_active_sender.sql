SELECT CAST(CASE WHEN COUNT_IF(is_active) = 0 THEN 1 ELSE 0 END AS DOUBLE) AS result_value
FROM mail_senders
