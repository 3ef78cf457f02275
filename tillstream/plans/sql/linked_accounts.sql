WITH RECURSIVE shipments AS (
    SELECT DISTINCT user_id, list_transform(
        [shipping_address.street, shipping_address.city, shipping_address.zip_code, shipping_address.country],
        lambda part: nullif(lower(trim(part, ' ')), '')
    ) AS address
    FROM transaction_events WHERE user_id IS NOT NULL
),
spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY address) AS hub FROM shipments WHERE list_count(address) = 4
),
links (source, target) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM shipments
    UNION SELECT target, origin FROM reached JOIN links ON source = user_id WHERE origin < target
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
