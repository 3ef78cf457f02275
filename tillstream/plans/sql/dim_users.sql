WITH $stored_events, $facts
SELECT DISTINCT user_id FROM fact_events
