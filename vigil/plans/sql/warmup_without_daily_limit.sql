SELECT CAST(COUNT(*) AS DOUBLE) AS result_value
FROM mail_senders
WHERE is_active AND warmup_enabled AND daily_limit = 0
