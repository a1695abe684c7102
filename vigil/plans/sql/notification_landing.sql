SELECT DISTINCT notification_id, sender_id, notif_type, recipient, received_at, CAST(received_at AS DATE) AS received_day,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.notificationType') END AS payload_type,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.mail.destination') AS VARCHAR[]) END
         AS destination
FROM ses_notifications
