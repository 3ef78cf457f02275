WITH $stored_events, $timed_events,
added AS (
    SELECT DISTINCT user_id, product_id, t AS added_at FROM timed_ue
    WHERE event_type = 'add_to_cart' AND COLUMNS(['user_id', 'product_id', 't']) IS NOT NULL
),
bought AS (
    SELECT user_id, unnest(products).product_id AS product_id, transaction_id, t FROM timed_tx
    WHERE transaction_type = 'purchase' AND status = 'completed' AND transaction_id IS NOT NULL
)
SELECT a.*, transaction_id, t AS purchased_at, t IS NULL AS abandoned
FROM added a
LEFT JOIN bought p ON p.user_id = a.user_id AND p.product_id = a.product_id
    AND t BETWEEN added_at AND added_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.user_id, a.product_id, added_at ORDER BY t, transaction_id) = 1
