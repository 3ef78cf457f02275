WITH $stored_events, $facts
SELECT product_name, sum(revenue)::DOUBLE AS revenue,
       sum(if(transaction_type = 'chargeback', -revenue, revenue))::DOUBLE AS revenue_after_chargebacks
FROM fact_lines GROUP BY ALL
