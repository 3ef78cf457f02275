WITH $message_payloads, $decoded_events
SELECT * EXCLUDE (topic, value, doc) FROM ue
