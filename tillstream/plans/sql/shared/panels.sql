panel_groups (panel, label, value) AS (
    SELECT 'total_sales', NULL, sum(total) FROM fact_lines HAVING count(*) > 0
    UNION ALL SELECT 'top_spender', user_id, sum(total) FROM fact_lines GROUP BY ALL
    UNION ALL SELECT 'most_bought_product', product_name, count(*) FROM fact_lines GROUP BY ALL
    UNION ALL SELECT 'top_country', country, count(*) FROM fact_lines GROUP BY ALL
    UNION ALL SELECT 'top_products', product_name, sum(revenue) FROM fact_lines GROUP BY ALL
    UNION ALL SELECT 'bottom_products', product_name, sum(revenue) FROM fact_lines GROUP BY ALL
    UNION ALL SELECT 'most_used_browser', browser, count(*) FROM fact_events GROUP BY ALL
    UNION ALL SELECT 'most_active_user', user_id, count(*) FROM fact_events GROUP BY ALL
    UNION ALL SELECT 'top_event_type', event_type, count(*) FROM fact_events GROUP BY ALL
    UNION ALL SELECT 'top_event_types', event_type, count(*) FROM fact_events GROUP BY ALL
),
panels AS (
    SELECT *, panel NOT IN ('top_products', 'bottom_products', 'top_event_types') AS is_tile,
           row_number() OVER (
               PARTITION BY panel ORDER BY if(panel = 'bottom_products', value, -value), label
           )::INT AS "position"
    FROM panel_groups
    QUALIFY "position" <= if(is_tile, 1, 10)
)
