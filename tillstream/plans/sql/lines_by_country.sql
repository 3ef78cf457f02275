WITH $stored_events, $facts
SELECT country, count(*) AS lines,
       row_number() OVER (ORDER BY count(*) DESC, country)::INT AS "position"
FROM fact_lines GROUP BY country
