WITH $stored_events, $facts, $panels
SELECT panel AS metric, label, value::DOUBLE AS value
FROM panels WHERE panel IN ('total_sales', 'top_spender', 'most_bought_product', 'top_country')
