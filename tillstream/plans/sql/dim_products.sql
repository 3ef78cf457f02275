WITH $stored_events, $facts
SELECT DISTINCT product_name FROM fact_lines
