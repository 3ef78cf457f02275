WITH $stored_events, $facts, $panels,
tiles (panel, metric, suffix) AS (VALUES
    ('total_sales', 'Total Sales', NULL),
    ('top_spender', 'Top Spender', NULL),
    ('most_bought_product', 'Most Bought Product', ' bought'),
    ('top_country', 'Top Buying Country', ' purchases'),
    ('most_used_browser', 'Most Used Browser', ' times used'),
    ('most_active_user', 'Most Active User', ' events'),
    ('top_event_type', 'Top Event', ' events')
)
SELECT metric, label, value::DOUBLE AS value,
       CASE panel
           WHEN 'total_sales' THEN '$' || format('{:,.2f}', value::DOUBLE)
           WHEN 'top_spender' THEN 'Total Spent $' || value
           ELSE value::BIGINT || suffix
       END AS caption
FROM panels JOIN tiles USING (panel)
