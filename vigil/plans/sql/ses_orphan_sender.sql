SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM ses_notifications n
WHERE n.sender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mail_senders m WHERE m.id = n.sender_id)
