WITH $stored_events, $facts
SELECT transaction_id, user_id, product_name, country, currency, payment_method, quantity,
       unit_price::DOUBLE AS unit_price, total::DOUBLE AS total, transaction_type, "timestamp"
FROM fact_lines
