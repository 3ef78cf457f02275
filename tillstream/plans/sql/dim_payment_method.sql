WITH $stored_events, $facts
SELECT DISTINCT payment_method FROM fact_lines
