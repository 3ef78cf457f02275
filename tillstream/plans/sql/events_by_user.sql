WITH $stored_events, $facts
SELECT user_id, count(*) AS events FROM fact_events GROUP BY ALL
