WITH $stored_events, $facts
SELECT row_number() OVER (ORDER BY sum(revenue), product_name)::INT AS "position",
       product_name, sum(revenue)::DOUBLE AS revenue
FROM fact_lines GROUP BY product_name QUALIFY "position" <= 10
