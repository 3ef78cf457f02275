WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (
        SELECT DISTINCT transaction_id, unnest(products).product_id AS product_id FROM transaction_events
        WHERE transaction_type = 'purchase' AND status = 'completed'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_a, count(*) / b.holding AS confidence_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.holding * b.holding) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.holding, b.holding HAVING count(*) >= 2
