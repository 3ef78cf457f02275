WITH $stored_events, $timed_events,
first_adds AS (
    SELECT user_id, product_id, min(t) AS t FROM timed_ue
    WHERE event_type = 'add_to_cart' AND COLUMNS(['user_id', 'product_id', 't']) IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT product_id,
           EXISTS (FROM timed_ue e WHERE e.user_id = a.user_id AND e.product_id = a.product_id
                   AND e.event_type = 'remove_from_cart' AND e.t >= a.t) AS removed,
           EXISTS (FROM (SELECT *, unnest(products) AS item FROM timed_tx) p
                   WHERE p.user_id = a.user_id AND p.item.product_id = a.product_id AND p.t >= a.t
                   AND p.transaction_type = 'purchase' AND p.status = 'completed') AS bought
    FROM first_adds a
)
SELECT product_id, count(*) AS adding_users, count(*) FILTER (removed) AS removing_users,
       count(*) FILTER (bought) AS buying_users, buying_users / adding_users AS conversion
FROM followed GROUP BY product_id
