SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM mail_senders
WHERE is_active AND lower(trim(sender_mode)) = 'ses'
  AND (aws_access_key IS NULL OR aws_secret_key IS NULL OR aws_region IS NULL)
