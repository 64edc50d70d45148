SELECT sha256(payload) AS payload_sha256, boat, event_time, min(message_id) AS message_id
FROM ({{boat_events}})
WHERE event_time IS NOT NULL
GROUP BY ALL
