WITH $stored_events, $timed_events,
sightings AS (
    SELECT product_id, t, min(product_name) AS product_name
    FROM (SELECT t, unnest(products, recursive := true) FROM timed_tx)
    WHERE COLUMNS(['t', 'product_id', 'product_name']) IS NOT NULL GROUP BY ALL
),
renames AS (
    SELECT * FROM sightings
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id ORDER BY t)
)
SELECT product_id, (row_number() OVER timeline)::INT AS version, product_name,
       t AS valid_from, lead(t) OVER timeline AS valid_to
FROM renames WINDOW timeline AS (PARTITION BY product_id ORDER BY t)
