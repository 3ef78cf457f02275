WITH $stored_events, $facts
SELECT browser, count(*) AS events,
       row_number() OVER (ORDER BY count(*) DESC, browser)::INT AS "position"
FROM fact_events GROUP BY browser
