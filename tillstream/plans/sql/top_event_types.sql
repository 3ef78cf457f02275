WITH $stored_events, $facts
SELECT row_number() OVER (ORDER BY count(*) DESC, event_type)::INT AS "position",
       event_type, count(*) AS events
FROM fact_events GROUP BY event_type QUALIFY "position" <= 10
