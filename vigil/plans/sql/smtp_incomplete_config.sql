SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM mail_senders
WHERE is_active AND lower(trim(sender_mode)) = 'smtp'
  AND (smtp_server IS NULL OR smtp_port IS NULL OR username IS NULL OR password IS NULL)
