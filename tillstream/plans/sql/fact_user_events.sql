WITH $stored_events, $facts
SELECT user_id, event_type, browser, device, session_id FROM fact_events
