WITH $stored_events, $facts
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(revenue) DESC, product_name)::INT AS "position",
       product_name, sum(revenue)::DOUBLE AS revenue
FROM fact_lines GROUP BY country, product_name QUALIFY "position" <= 10
