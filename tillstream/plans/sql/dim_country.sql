WITH $stored_events, $facts
SELECT DISTINCT country FROM fact_lines
