WITH $stored_events, $facts,
sightings (table_name, member, landed_at) AS (
    SELECT 'dim_products', product_name, landed_at FROM fact_lines
    UNION ALL SELECT 'dim_country', country, landed_at FROM fact_lines
    UNION ALL SELECT 'dim_currency', currency, landed_at FROM fact_lines
    UNION ALL SELECT 'dim_payment_method', payment_method, landed_at FROM fact_lines
    UNION ALL SELECT 'dim_users', user_id, landed_at FROM fact_events
    UNION ALL SELECT 'dim_browser', browser, landed_at FROM fact_events
)
SELECT table_name, member, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM sightings GROUP BY ALL
