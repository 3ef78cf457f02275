WITH $stored_events, $timed_events,
changes AS (
    SELECT DISTINCT event_id, user_id, product_id, event_type, t, quantity FROM timed_ue
    WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND regexp_full_match(quantity, '[0-9]{1,9}')
      AND COLUMNS(['user_id', 'product_id', 't']) IS NOT NULL
),
carts AS (
    SELECT user_id, product_id, max(t) AS changed_at,
           list(quantity::BIGINT * if(event_type = 'add_to_cart', 1, -1) ORDER BY t, event_type) AS steps
    FROM changes GROUP BY ALL
)
SELECT user_id, product_id,
       list_reduce([0] || steps, lambda held, step: greatest(held + step, 0)) AS units, changed_at
FROM carts WHERE units > 0
