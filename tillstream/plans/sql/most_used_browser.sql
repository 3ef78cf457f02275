WITH $stored_events, $facts
SELECT browser, count(*) AS events FROM fact_events GROUP BY ALL ORDER BY events DESC, browser LIMIT 1
