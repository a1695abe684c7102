WITH bad AS (SELECT * FROM send_log WHERE recipient IS NULL OR status IS NULL OR sender_id IS NULL),
first AS (SELECT * FROM bad ORDER BY id LIMIT 10)
SELECT 'null_critical_fields' AS rule_name,
       (SELECT list(MAP {'id': CAST(id AS VARCHAR), 'sender_id': CAST(sender_id AS VARCHAR), 'recipient': recipient,
                         'status': status, 'provider': provider, 'error_msg': error_msg,
                         'sent_at': CAST(sent_at AS VARCHAR), 'inserted_at': CAST(inserted_at AS VARCHAR)} ORDER BY id)
        FROM first) AS sample_data,
       CAST((SELECT COUNT(*) FROM first) AS BIGINT) AS sample_count,
       CAST(COUNT(*) AS BIGINT) AS total_violation_count
FROM bad
HAVING COUNT(*) > 0
