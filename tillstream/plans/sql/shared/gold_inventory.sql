gold_inventory (table_name, batch_id, member, row_count, amount) AS (
    SELECT 'fact_transactions', batch_id, user_id, count(*), sum(total)::DOUBLE FROM fact_lines GROUP BY ALL
    UNION SELECT 'fact_user_events', batch_id, user_id, count(*), NULL FROM fact_events GROUP BY ALL
    UNION SELECT 'dim_products', batch_id, product_name, 1, NULL FROM fact_lines
    UNION SELECT 'dim_country', batch_id, country, 1, NULL FROM fact_lines
    UNION SELECT 'dim_currency', batch_id, currency, 1, NULL FROM fact_lines
    UNION SELECT 'dim_payment_method', batch_id, payment_method, 1, NULL FROM fact_lines
    UNION SELECT 'dim_users', batch_id, user_id, 1, NULL FROM fact_events
    UNION SELECT 'dim_browser', batch_id, browser, 1, NULL FROM fact_events
)
