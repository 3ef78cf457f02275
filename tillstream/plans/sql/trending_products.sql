WITH $stored_events, $timed_events,
orders AS (
    SELECT transaction_id, products, date_trunc('week', min(t))::DATE AS week
    FROM timed_tx
    WHERE transaction_type = 'purchase' AND status = 'completed' AND transaction_id IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
),
weekly AS (
    SELECT week, item.product_id, sum(item.quantity)::BIGINT AS units
    FROM (SELECT week, unnest(products) AS item FROM orders)
    WHERE item.product_id IS NOT NULL AND item.quantity > 0
    GROUP BY ALL
),
compared AS (
    SELECT this.*, coalesce(earlier.units, 0) AS previous_units
    FROM weekly this LEFT JOIN weekly earlier ON earlier.product_id = this.product_id AND earlier.week = this.week - 7
    WHERE this.week > (SELECT min(week) FROM weekly)
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY previous_units - units, product_id)::INT AS "position",
       product_id, units, previous_units
FROM compared WHERE units > previous_units
QUALIFY "position" <= 10
