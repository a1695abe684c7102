SELECT 'recipient' AS column_name, CAST(min(strlen(recipient)) AS BIGINT) AS min_length, CAST(max(strlen(recipient)) AS BIGINT) AS max_length, round(avg(strlen(recipient)), 4) AS avg_length FROM send_log
UNION ALL
SELECT 'status' AS column_name, CAST(min(strlen(status)) AS BIGINT) AS min_length, CAST(max(strlen(status)) AS BIGINT) AS max_length, round(avg(strlen(status)), 4) AS avg_length FROM send_log
UNION ALL
SELECT 'provider' AS column_name, CAST(min(strlen(provider)) AS BIGINT) AS min_length, CAST(max(strlen(provider)) AS BIGINT) AS max_length, round(avg(strlen(provider)), 4) AS avg_length FROM send_log
UNION ALL
SELECT 'error_msg' AS column_name, CAST(min(strlen(error_msg)) AS BIGINT) AS min_length, CAST(max(strlen(error_msg)) AS BIGINT) AS max_length, round(avg(strlen(error_msg)), 4) AS avg_length FROM send_log
