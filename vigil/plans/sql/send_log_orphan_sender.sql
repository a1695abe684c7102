SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM send_log s
WHERE s.sender_id IS NULL OR NOT EXISTS (SELECT 1 FROM mail_senders m WHERE m.id = s.sender_id)
