WITH $stored_events, $facts
SELECT event_type, count(*) AS events FROM fact_events GROUP BY ALL ORDER BY events DESC, event_type LIMIT 1
