WITH $stored_events, $facts
SELECT DISTINCT browser FROM fact_events
