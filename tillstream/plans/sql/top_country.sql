WITH $stored_events, $facts
SELECT country, count(*) AS lines FROM fact_lines GROUP BY ALL ORDER BY lines DESC, country LIMIT 1
