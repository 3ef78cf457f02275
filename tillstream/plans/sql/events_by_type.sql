WITH $stored_events, $facts
SELECT event_type, count(*) AS events,
       row_number() OVER (ORDER BY count(*) DESC, event_type)::INT AS "position"
FROM fact_events GROUP BY event_type
