WITH $stored_events, $timed_events,
orders AS (
    SELECT currency, products, min(t) AS t FROM timed_tx
    WHERE transaction_type = 'purchase' AND status = 'completed'
      AND transaction_id IS NOT NULL AND currency IS NOT NULL AND t IS NOT NULL
    GROUP BY transaction_id, currency, products
),
sold AS (
    SELECT *, least(max(unit_price) OVER (PARTITION BY product_id, currency ORDER BY t),
                    max(unit_price) OVER (PARTITION BY product_id, currency ORDER BY t DESC)) AS in_force
    FROM (SELECT currency, t, unnest(products, recursive := true) FROM orders)
    WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT product_id, currency, arg_max(in_force, t)::DOUBLE AS list_price, sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (unit_price < in_force), 0)::BIGINT AS discounted_units,
       sum(quantity * (in_force - unit_price))::DOUBLE AS discount
FROM sold GROUP BY product_id, currency
