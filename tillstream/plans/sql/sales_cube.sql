WITH $stored_events, $facts
SELECT country, currency, payment_method, count(*) AS lines,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT user_id) AS users,
       sum(revenue)::DOUBLE AS revenue
FROM fact_lines GROUP BY CUBE (country, currency, payment_method) HAVING count(*) > 0
