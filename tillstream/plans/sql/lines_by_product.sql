WITH $stored_events, $facts
SELECT product_name, count(*) AS lines FROM fact_lines GROUP BY ALL
