WITH $stored_events, $facts
SELECT DISTINCT currency FROM fact_lines
